-- uses: clean_objects
SELECT file_name, record_id FROM clean_objects WHERE class = 'None'
