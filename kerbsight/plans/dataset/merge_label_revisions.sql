-- uses: label_source = current_label_source, clean_objects
SELECT c.*, revision_id FROM clean_objects c JOIN label_source l ON l.file_name = c.image_id || '.txt'
