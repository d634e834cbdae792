-- uses: clean_objects
SELECT file_name, record_id, class, coalesce(split, 'unassigned') AS split
FROM clean_objects
LEFT JOIN (
    SELECT DISTINCT ON (file_name) file_name, split
    FROM saved_splits
    WHERE split IS NOT NULL
    ORDER BY file_name, listed_at DESC, split DESC
) USING (file_name)
WHERE class != 'None'
