-- uses: greedy_matches
SELECT pred_id, iou_pct, run, image_id, class_id, score, object_idx, is_true FROM greedy_matches
