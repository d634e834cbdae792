-- uses: compare_runs, training_epochs
SELECT *, if(least(baseline_epochs, variant_epochs) = 0, NULL,
             delta_map / nullif(variant_epochs - baseline_epochs, 0)) AS map_per_epoch
FROM (
    SELECT * EXCLUDE (kind),
           (SELECT count(*) FROM training_epochs WHERE run = baseline_run) AS baseline_epochs,
           (SELECT count(*) FROM training_epochs WHERE run = variant_run) AS variant_epochs
    FROM run_pairs
    WHERE kind = 'epoch_ablation'
)
JOIN compare_runs USING (experiment_id, baseline_run, variant_run)
