-- uses: export_contents
SELECT file_name, status, n_labels FROM export_contents WHERE status != 'written'
