-- The label folder with all revisions saved into it.
SELECT 1 AS setting, file_name, content, revision_id
FROM (
    SELECT file_name, content, NULL AS revision_id, modified_at AS saved_at FROM label_files
    UNION ALL
    SELECT file_name, content, revision_id, edited_at FROM label_revisions
)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY saved_at DESC, revision_id DESC NULLS LAST) = 1
    AND content IS NOT NULL
