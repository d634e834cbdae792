-- uses: image_dimensions, label_objects, camera_intrinsics
SELECT image_id || '_' || coalesce(object_idx::VARCHAR, 'empty') AS record_id,
       image_id, file_name, image_width, image_height,
       coalesce(o.class, 'None') AS class,
       bbox_left, bbox_top,
       bbox_right - bbox_left AS bbox_width,
       bbox_bottom - bbox_top AS bbox_height,
       bbox_left + 0.5 * bbox_width AS bbox_cx,
       bbox_top + 0.5 * bbox_height AS bbox_cy,
       bbox_width / image_width AS bbox_w_norm,
       bbox_height / image_height AS bbox_h_norm,
       bbox_width / greatest(bbox_height, 1e-6) AS aspect_ratio,
       coalesce(bbox_width * bbox_height, 0) AS bbox_area,
       loc_z AS true_depth_m,
       sqrt(loc_x * loc_x + loc_y * loc_y + loc_z * loc_z) AS true_distance_m,
       CASE WHEN object_idx IS NULL THEN NULL
            WHEN fx != 0 AND bbox_height > 0
            THEN (CASE o.class WHEN 'Car' THEN 1.5 WHEN 'Truck' THEN 3.0 ELSE 1.7 END * fx) / bbox_height
            ELSE 1 / greatest(bbox_h_norm, 1e-6) END AS fallback_distance_m,
       fx, fy, cx, cy
FROM image_dimensions
JOIN camera_intrinsics USING (image_id)
LEFT JOIN label_objects o USING (image_id)
WHERE readable
  AND status != 'malformed'
  AND image_id || '.txt' IN (SELECT file_name FROM label_source EXCEPT SELECT file_name FROM label_lines WHERE is_bad)
