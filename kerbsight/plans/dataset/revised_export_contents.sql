-- uses: label_source = current_label_source, export_contents
SELECT * FROM export_contents
