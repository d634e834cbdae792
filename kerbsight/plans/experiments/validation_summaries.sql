-- uses: normalize_metrics, latest_validation_run
-- Each project's validation report, but for its text.
SELECT DISTINCT ON (project)
       project, result_id, model_path AS model, saved_plots_dir, predictions_json,
       layout, precision, recall, f1_score, map50, map50_95
FROM validator_results
JOIN normalize_metrics USING (result_id)
LEFT JOIN latest_validation_run USING (project)
WHERE layout != 'unreadable'
ORDER BY project, finished_at DESC, result_id DESC
