-- uses: clean_objects
SELECT coalesce(class, 'ALL') AS class,
       count(*) AS n_objects,
       count(DISTINCT file_name) AS n_images,
       avg(bbox_width) FILTER (has_area) AS mean_width,
       avg(bbox_height) FILTER (has_area) AS mean_height,
       avg(bbox_area) FILTER (has_area) AS mean_area,
       median(aspect_ratio) FILTER (has_area) AS median_aspect,
       min(true_distance_m) FILTER (true_depth_m > 0) AS min_distance_m,
       median(true_distance_m) FILTER (true_depth_m > 0) AS median_distance_m,
       max(true_distance_m) FILTER (true_depth_m > 0) AS max_distance_m
FROM (SELECT *, bbox_width > 0 AND bbox_height > 0 AS has_area FROM clean_objects WHERE class != 'None') objects
GROUP BY ROLLUP (objects.class)
HAVING count(*) > 0
