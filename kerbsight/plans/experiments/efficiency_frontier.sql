-- uses: metric_reports
WITH models AS (
    SELECT model, family, params, gflops, count(*) AS n_runs, max(map50_95) AS best_map, median(map50_95) AS median_map,
           first(run ORDER BY map50_95 DESC, run) AS best_run
    FROM (SELECT DISTINCT model, run FROM experiment_runs) JOIN model_specs USING (model) JOIN metric_reports USING (run)
    WHERE map50_95 IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(gflops IS NULL, NULL, NOT EXISTS (
    FROM models rival
    WHERE rival.gflops <= m.gflops AND rival.median_map >= m.median_map
      AND (rival.gflops < m.gflops OR rival.median_map > m.median_map)
)) AS on_frontier
FROM models m
