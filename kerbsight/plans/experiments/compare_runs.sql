-- uses: run_pairs, metric_reports
SELECT experiment_id, baseline_run, variant_run,
       b.map50_95 AS baseline_map, v.map50_95 AS variant_map, b.f1_score AS baseline_f1, v.f1_score AS variant_f1,
       variant_map - baseline_map AS delta_map, variant_f1 - baseline_f1 AS delta_f1
FROM run_pairs
LEFT JOIN metric_reports b ON b.run = baseline_run
LEFT JOIN metric_reports v ON v.run = variant_run
