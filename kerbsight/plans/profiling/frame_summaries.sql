-- uses: clean_objects
SELECT *
FROM (
    SELECT file_name,
           count(*) FILTER (class = 'Car') AS n_cars,
           count(*) FILTER (class = 'Pedestrian') AS n_pedestrians,
           count(*) FILTER (class = 'Cyclist') AS n_cyclists,
           count(*) FILTER (class = 'Van') AS n_vans,
           count(*) FILTER (class = 'Truck') AS n_trucks
    FROM clean_objects
    GROUP BY ALL
)
LEFT JOIN (
    SELECT DISTINCT ON (file_name)
           file_name, record_id AS nearest_record_id, class AS nearest_class, true_distance_m AS nearest_distance_m
    FROM clean_objects
    WHERE true_depth_m > 0
    ORDER BY file_name, true_distance_m, length(record_id), record_id
) USING (file_name)
