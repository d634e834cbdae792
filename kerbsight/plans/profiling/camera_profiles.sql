-- uses: clean_objects
SELECT image_width, image_height, fx, fy, cx, cy,
       count(DISTINCT file_name) AS n_frames,
       count(*) FILTER (class = 'None') AS n_empty_frames,
       count(*) FILTER (class != 'None') AS n_objects,
       if(fx > 0, degrees(2 * atan(image_width / (2 * fx))), NULL) AS horizontal_fov_deg,
       median(fallback_distance_m / true_depth_m)
           FILTER (fx > 0 AND bbox_height > 0 AND true_depth_m > 0) AS median_depth_ratio
FROM clean_objects
GROUP BY image_width, image_height, fx, fy, cx, cy
