WITH elements AS (
    SELECT path, unnest(if(json_valid(predictions_text), predictions_text, '[]') -> '$[*]') AS e FROM validation_folders
),
boxes AS (
    SELECT path,
           CASE WHEN json_type(e, 'image_id') = 'VARCHAR' THEN e ->> 'image_id'
                WHEN regexp_full_match(e ->> 'image_id', '\d+')
                THEN repeat('0', 8 - length(e ->> 'image_id')) || (e ->> 'image_id') END AS image_id,
           try_cast(e ->> 'category_id' AS INTEGER) AS class_id,
           try_cast(e -> 'bbox' AS DOUBLE[]) AS bbox,
           try_cast(e ->> 'score' AS DOUBLE) AS score
    FROM elements
    WHERE json_type(e, 'category_id') IN ('BIGINT', 'UBIGINT')
      AND json_type(e, 'score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_array_length(e, 'bbox') = 4
      AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(e, '$.bbox[*]'))
)
SELECT path, image_id,
       (row_number() OVER (PARTITION BY path, image_id ORDER BY score DESC, class_id, bbox) - 1)::INTEGER AS det_no,
       class_id, bbox[1] AS bbox_left, bbox[2] AS bbox_top, bbox[3] AS bbox_width, bbox[4] AS bbox_height, score
FROM boxes
WHERE image_id IS NOT NULL AND class_id IS NOT NULL
