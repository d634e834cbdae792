-- uses: clean_objects
WITH checks AS (
    SELECT file_name, record_id, c.class,
           bbox_right <= o.bbox_left OR bbox_bottom <= o.bbox_top AS no_area,
           NOT (o.bbox_left BETWEEN 0 AND image_width AND bbox_right BETWEEN 0 AND image_width
                AND o.bbox_top BETWEEN 0 AND image_height AND bbox_bottom BETWEEN 0 AND image_height) AS outside_image,
           NOT (bbox_cx BETWEEN 0 AND image_width AND bbox_cy BETWEEN 0 AND image_height) AS centre_outside,
           true_depth_m <= 0 AS no_depth,
           coalesce(fx, 0) = 0 AS no_focal_length,
           object_idx > min(object_idx) OVER (
               PARTITION BY file_name, c.class, o.bbox_left, o.bbox_top, bbox_right, bbox_bottom
           ) AS repeated
    FROM clean_objects c
    JOIN label_objects o ON c.image_id = o.image_id AND record_id = o.image_id || '_' || object_idx
)
SELECT file_name, record_id, class, issue
FROM checks UNPIVOT (applies FOR issue IN (no_area, outside_image, centre_outside, no_depth, no_focal_length, repeated))
WHERE applies
