-- uses: clean_objects
SELECT class,
       if(fx != 0 AND bbox_height > 0, 'pinhole', 'inverse_height') AS branch,
       least(80, floor(true_depth_m / 10) * 10)::INTEGER AS band_m,
       count(*) AS n_objects,
       avg(miss) AS mean_error_m,
       avg(abs(miss)) AS mean_abs_error_m,
       sqrt(avg(miss * miss)) AS rmse_m,
       median(abs(miss) / true_distance_m) AS median_rel_error
FROM (SELECT *, fallback_distance_m - true_distance_m AS miss FROM clean_objects WHERE true_depth_m > 0)
GROUP BY ALL
