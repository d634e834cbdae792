-- uses: ingest_prediction_files
-- The saved files as a prediction log, in which each file is a run.
SELECT row_number() OVER (ORDER BY path, image_id, det_no) AS pred_id, path AS run, image_id, class_id AS category_id,
       [bbox_left, bbox_top, bbox_width, bbox_height] AS bbox, score
FROM ingest_prediction_files
