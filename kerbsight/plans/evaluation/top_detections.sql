-- uses: usable_boxes
SELECT *, row_number() OVER (PARTITION BY run, image_id ORDER BY score DESC, pred_id)::INTEGER AS det_rank
FROM usable_boxes
WHERE score >= 0.001
QUALIFY det_rank <= 300
