-- uses: candidate_boxes = configured_candidates, surviving_boxes
SELECT * EXCLUDE (setting, max_iou, rival_class, max_det, n_suppressed) FROM surviving_boxes WHERE det_rank <= max_det
