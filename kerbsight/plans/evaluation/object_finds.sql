-- uses: confident_matches, run_truth
-- Each run's objects, with the confident box that takes them, if any.
SELECT t.*, m.pred_id, m.score, m.bbox_height AS found_height, shared / united AS iou
FROM run_truth t
LEFT JOIN confident_matches m USING (run, image_id, object_idx)
LEFT JOIN box_overlaps o ON o.pred_id = m.pred_id AND o.object_idx = t.object_idx
