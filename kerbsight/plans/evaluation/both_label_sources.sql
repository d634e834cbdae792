-- uses: current_label_source
SELECT 0 AS setting, file_name, content FROM label_files
UNION ALL
SELECT setting, file_name, content FROM current_label_source
