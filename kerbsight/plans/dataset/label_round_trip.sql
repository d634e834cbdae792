-- uses: export_contents
SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY object_idx) - 1)::INTEGER AS position,
       record_id, class,
       split_part(line, ' ', 2)::DOUBLE * image_width AS back_cx,
       split_part(line, ' ', 3)::DOUBLE * image_height AS back_cy,
       split_part(line, ' ', 4)::DOUBLE * image_width AS back_width,
       split_part(line, ' ', 5)::DOUBLE * image_height AS back_height,
       [xc, yc, w, h] != [bbox_cx / image_width, bbox_cy / image_height, bbox_w_norm, bbox_h_norm] AS clamped
FROM (SELECT *, file_name[:-5] || '_' || object_idx AS record_id FROM export_label_lines WHERE class_id <= 2)
JOIN clean_objects USING (file_name, record_id)
JOIN export_contents USING (file_name)
WHERE status = 'written'
