-- uses: assign_saved_split
WITH objects AS (
    SELECT class, split, fx / bbox_height AS x, true_distance_m AS y
    FROM clean_objects JOIN assign_saved_split USING (file_name, record_id, class)
    WHERE fx > 0 AND bbox_width > 0 AND bbox_height > 0 AND true_depth_m > 0
),
heights AS (
    SELECT class, sum(x * y) / sum(x * x) AS fitted_height_m,
           (CASE class WHEN 'Car' THEN 1.5 WHEN 'Truck' THEN 3.0 ELSE 1.7 END)::DOUBLE AS fixed_height_m
    FROM objects
    WHERE split = 'train'
    GROUP BY class
)
SELECT class,
       count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'val') AS n_val,
       fitted_height_m, fixed_height_m,
       sqrt(avg(pow(fitted_height_m * x - y, 2)) FILTER (split = 'val')) AS fitted_rmse_m,
       sqrt(avg(pow(fixed_height_m * x - y, 2)) FILTER (split = 'val')) AS fixed_rmse_m
FROM objects JOIN heights USING (class)
GROUP BY ALL
