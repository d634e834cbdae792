-- uses: compare_runs, training_time, run_arguments
SELECT *,
       (SELECT max(total_seconds) FROM training_time WHERE run = baseline_run) AS baseline_seconds,
       (SELECT max(total_seconds) FROM training_time WHERE run = variant_run) AS variant_seconds
FROM (
    SELECT * EXCLUDE (kind),
           (SELECT arg_value FROM run_arguments WHERE run = variant_run AND arg_key = 'model') AS start_weights,
           (SELECT arg_value FROM run_arguments WHERE run = variant_run AND arg_key = 'freeze') AS frozen_layers
    FROM run_pairs
    WHERE kind = 'transfer'
)
JOIN compare_runs USING (experiment_id, baseline_run, variant_run)
