-- uses: clean_objects
SELECT file_name,
       try_cast(string_split(record_id, '_')[-1] AS INTEGER) AS object_idx,
       (list_position(['Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck'], class) - 1)::INTEGER AS class_id,
       abs(greatest(0, least(1, bbox_cx / image_width))) AS xc,
       abs(greatest(0, least(1, bbox_cy / image_height))) AS yc,
       abs(greatest(0, least(1, bbox_w_norm))) AS w,
       abs(greatest(0, least(1, bbox_h_norm))) AS h,
       printf('%d %.6f %.6f %.6f %.6f', class_id, xc, yc, w, h) AS line
FROM clean_objects
WHERE class != 'None'
