-- uses: sound_reports
SELECT run, metric, stated,
       if(list_count(numbers) = len(numbers), list_avg(numbers), NULL) AS class_mean,
       coalesce(stated, if(starts_with(metric, 'map'), NULL, class_mean)) AS macro_value,
       abs(stated - class_mean) <= 1e-9 AS agrees
FROM (
    SELECT run, unnest(['precision', 'recall', 'f1_score', 'map50', 'map50_95']) AS metric,
           unnest(stated) AS stated, unnest(lists) AS numbers
    FROM sound_reports
)
