-- uses: image_dimensions, label_lines, projection_lines
SELECT 'image' AS source, file_name, -1 AS line_no,
       if(octet_length(content) = 0, 'empty_file', 'bad_header') AS reason, NULL::VARCHAR AS bad_token
FROM image_dimensions JOIN image_files USING (file_name)
WHERE NOT readable
UNION ALL
SELECT 'label', file_name, line_no::INTEGER, 'bad_number', bad_token FROM label_lines WHERE outcome = 'bad_number'
UNION ALL
SELECT 'calib', file_name, line_no::INTEGER,
       if(len(tokens) = 12, 'bad_number', 'wrong_count'), if(len(tokens) = 12, bad_token, NULL)
FROM projection_lines
WHERE status = 'malformed'
