-- uses: training_epochs, run_arguments, metric_reports
SELECT run, n_files, last_modified, planned_epochs, coalesce(n, 0) AS logged_epochs,
       CASE WHEN n IS NULL THEN 'no_epochs'
            WHEN planned_epochs IS NULL THEN 'no_plan'
            ELSE ['short', 'complete', 'extended'][2 + sign(n - planned_epochs)] END AS state,
       n_classes IS NOT NULL AS has_report, map50_95
FROM (SELECT run, count(*) AS n_files, max(modified_at) AS last_modified FROM run_artifacts GROUP BY run)
LEFT JOIN (SELECT run, count(*) AS n FROM training_epochs GROUP BY run) USING (run)
LEFT JOIN (
    SELECT run, try_cast(arg_value AS INTEGER) AS planned_epochs
    FROM run_arguments
    WHERE arg_key = 'epochs' AND regexp_full_match(arg_value, '\d{1,9}')
) USING (run)
LEFT JOIN metric_reports USING (run)
