-- uses: predictions = saved_prediction_log, run_metrics, validation_summaries
SELECT path, f.project, model,
       if(json_valid(predictions_text), json_type(predictions_text) = 'ARRAY', false) AS readable,
       coalesce(n_images, 0) AS n_images, coalesce(n_truth, 0) AS n_truth, coalesce(n_predictions, 0) AS n_predictions,
       score_pct, m.precision, m.recall, m.f1_score, m.map50, m.map50_95
FROM validation_folders f
LEFT JOIN run_metrics m ON run = path
LEFT JOIN validation_summaries ON saved_plots_dir = path
WHERE predictions_text IS NOT NULL
