-- uses: label_objects
WITH listed AS (
    SELECT regexp_replace(file_name, '\.[^.]*$', '') AS image_id, * FROM saved_splits WHERE split IS NOT NULL
)
SELECT a.image_id,
       list_sort(list(DISTINCT a.split)) AS splits,
       list_sort(list(DISTINCT a.file_name)) AS file_names,
       min(greatest(a.listed_at, b.listed_at)) AS leaked_since,
       (SELECT count(*) FROM label_objects o WHERE o.image_id = a.image_id) AS n_objects
FROM listed a
JOIN listed b ON a.image_id = b.image_id AND a.split != b.split
GROUP BY a.image_id
