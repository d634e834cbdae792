-- uses: assign_saved_split
WITH cells AS (
    SELECT split, class, count(record_id) AS n_objects, count(DISTINCT file_name) AS n_images
    FROM (
        SELECT split, unnest(['Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck']) AS class
        FROM (SELECT DISTINCT split FROM assign_saved_split)
    )
    LEFT JOIN assign_saved_split USING (split, class)
    GROUP BY ALL
)
SELECT *,
       n_objects / sum(n_objects) OVER (PARTITION BY split) AS share_in_split,
       sum(n_objects) OVER (PARTITION BY class) / sum(n_objects) OVER () AS share_overall,
       n_objects / nullif(sum(n_objects) OVER (PARTITION BY class), 0) AS share_of_class
FROM cells
