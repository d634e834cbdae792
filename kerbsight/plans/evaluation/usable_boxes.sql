-- uses: prediction_outcomes
SELECT pred_id, run, image_id, category_id AS class_id,
       bbox[1] AS bbox_left, bbox[2] AS bbox_top, bbox[3] AS bbox_width, bbox[4] AS bbox_height, score
FROM prediction_outcomes
WHERE outcome IN ('ok', 'no_area')
