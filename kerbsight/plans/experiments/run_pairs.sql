SELECT DISTINCT experiment_id, b.run AS baseline_run, v.run AS variant_run, if(b.kind = v.kind, b.kind, NULL) AS kind
FROM experiment_runs b JOIN experiment_runs v USING (experiment_id)
WHERE b.arm = 'baseline' AND v.arm = 'variant'
