-- uses: prediction_outcomes
SELECT run, outcome, count(*) AS n_predictions, sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (file_name IS NULL) AS n_unlabelled
FROM prediction_outcomes
LEFT JOIN label_files ON file_name = image_id || '.txt'
GROUP BY ALL
