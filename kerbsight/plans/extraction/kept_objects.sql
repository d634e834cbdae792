-- uses: label_lines
-- The typed objects of each version of the label folder.
SELECT setting, file_name[:-5] AS image_id,
       (row_number() OVER (PARTITION BY setting, file_name ORDER BY line_no) - 1)::INTEGER AS object_idx,
       line_no::INTEGER AS line_no, tokens[1] AS class, class_id::INTEGER AS class_id,
       n[1] AS bbox_left, n[2] AS bbox_top, n[3] AS bbox_right, n[4] AS bbox_bottom,
       n[5] AS height_m, n[6] AS width_m, n[7] AS length_m,
       n[8] AS loc_x, n[9] AS loc_y, n[10] AS loc_z, n[11] AS rotation_y
FROM (SELECT *, try_cast(tokens[5:15] AS DOUBLE[]) AS n FROM label_lines WHERE outcome = 'kept')
