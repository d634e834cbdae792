-- uses: object_finds, camera_intrinsics
SELECT run, class_id, count(*) AS n,
       avg(scale / found_height - distance) AS mean_error_m,
       avg(abs(scale / found_height - distance)) AS mean_abs_error_m,
       avg(abs(scale / (bbox_bottom - bbox_top) - distance)) AS label_abs_error_m
FROM (
    SELECT *, CASE class WHEN 'Car' THEN 1.5 WHEN 'Truck' THEN 3.0 ELSE 1.7 END * fx AS scale,
           sqrt(loc_x * loc_x + loc_y * loc_y + loc_z * loc_z) AS distance
    FROM object_finds JOIN camera_intrinsics USING (image_id)
    WHERE pred_id IS NOT NULL AND loc_z > 0 AND fx != 0
)
GROUP BY ALL
