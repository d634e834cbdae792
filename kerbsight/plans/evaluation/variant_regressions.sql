-- uses: object_finds, run_pairs
SELECT *, (n_gained - n_lost) / (n_both + n_lost + n_gained + n_neither) AS delta_recall
FROM (
    SELECT experiment_id, baseline_run, variant_run, b.class_id,
           count(*) FILTER (b.pred_id IS NOT NULL AND v.pred_id IS NOT NULL) AS n_both,
           count(*) FILTER (b.pred_id IS NOT NULL AND v.pred_id IS NULL) AS n_lost,
           count(*) FILTER (b.pred_id IS NULL AND v.pred_id IS NOT NULL) AS n_gained,
           count(*) FILTER (b.pred_id IS NULL AND v.pred_id IS NULL) AS n_neither
    FROM run_pairs
    JOIN object_finds b ON b.run = baseline_run
    JOIN object_finds v ON v.run = variant_run AND v.image_id = b.image_id AND v.object_idx = b.object_idx
    GROUP BY ALL
)
