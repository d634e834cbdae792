-- uses: candidate_boxes = floored_candidates, scored_boxes = final_boxes, run_metrics
SELECT * FROM run_metrics
