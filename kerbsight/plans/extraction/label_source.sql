-- The label files to parse. Several versions of the folder are told apart by setting.
SELECT 0 AS setting, file_name, content, NULL::BIGINT AS revision_id FROM label_files
