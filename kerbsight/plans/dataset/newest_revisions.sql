-- The newest revision of every revised label file, in the shape of a label source.
SELECT DISTINCT ON (file_name) 0 AS setting, *, count(DISTINCT revision_id) OVER (PARTITION BY file_name) AS n_revisions
FROM label_revisions
WHERE file_name[-4:] = '.txt'
ORDER BY file_name, edited_at DESC, revision_id DESC
