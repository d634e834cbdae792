-- uses: export_label_lines
SELECT file_name[:-5] AS image_id, file_name, count(*) AS n_labels,
       string_agg(line || chr(10), '' ORDER BY object_idx) AS label_text
FROM export_label_lines
GROUP BY ALL
