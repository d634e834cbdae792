-- uses: run_pairs, per_class_metrics
WITH classes AS (
    SELECT DISTINCT ON (run, class_name) * FROM per_class_metrics WHERE class_name IS NOT NULL ORDER BY class_id
),
pairs AS (
    FROM run_pairs
    WHERE baseline_run IN (SELECT run FROM per_class_metrics) AND variant_run IN (SELECT run FROM per_class_metrics)
)
SELECT experiment_id, baseline_run, variant_run, class_name, b.ap50_95 AS baseline_ap, v.ap50_95 AS variant_ap,
       v.ap50_95 - b.ap50_95 AS delta_ap, v.recall - b.recall AS delta_recall, v.f1_score - b.f1_score AS delta_f1
FROM (FROM pairs JOIN classes ON run = baseline_run) b
FULL JOIN (FROM pairs JOIN classes ON run = variant_run) v USING (experiment_id, baseline_run, variant_run, class_name)
