-- uses: metric_reports
SELECT experiment_id, run, model, params, gflops, precision, recall, map50, map50_95,
       if(map50_95 IS NULL, NULL, rank() OVER best_first)::INTEGER AS place,
       max(map50_95) OVER (PARTITION BY experiment_id) - map50_95 AS gap_to_best,
       coalesce(place = 1, false) AS is_winner
FROM (SELECT DISTINCT * FROM experiment_runs WHERE kind = 'architecture')
LEFT JOIN metric_reports USING (run)
LEFT JOIN model_specs USING (model)
WINDOW best_first AS (PARTITION BY experiment_id ORDER BY map50_95 DESC NULLS LAST)
