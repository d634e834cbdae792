-- uses: metric_reports
SELECT experiment_id, len(runs) AS n_reported, runs[1] AS best_run, maps[1] AS best_map,
       runs[2] AS runner_up, maps[1] - maps[2] AS margin
FROM (
    SELECT experiment_id, list(run ORDER BY map50_95 DESC, run) AS runs, list(map50_95 ORDER BY map50_95 DESC) AS maps
    FROM (SELECT DISTINCT experiment_id, run FROM experiment_runs) JOIN metric_reports USING (run)
    WHERE map50_95 IS NOT NULL
    GROUP BY ALL
)
