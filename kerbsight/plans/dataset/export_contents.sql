-- uses: export_label_lines
-- An export of the first three classes, but for the side that each picture draws.
WITH pictures AS (
    SELECT file_name, count(*) AS n_labels, string_agg(line || chr(10), '' ORDER BY object_idx) AS lines
    FROM export_label_lines
    WHERE class_id <= 2
    GROUP BY ALL
),
judged AS (
    SELECT *,
           CASE WHEN removed_at IS NOT NULL THEN 'missing_image'
                WHEN count_if(removed_at IS NULL) OVER (PARTITION BY file_name[:-5]) > 1 THEN 'name_clash'
                ELSE 'written' END AS status
    FROM pictures JOIN image_files USING (file_name)
)
SELECT file_name, status, n_labels,
       if(status = 'written', file_name[:-5] || '.txt', NULL) AS label_file,
       if(status = 'written', lines, NULL) AS label_text
FROM judged
