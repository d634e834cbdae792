-- uses: sound_reports
SELECT run, paths[1] AS model_path, paths[2] AS saved_plots_dir, paths[3] AS predictions_json,
       stated[1] AS precision, stated[2] AS recall, stated[3] AS f1_score, stated[4] AS map50, stated[5] AS map50_95,
       coalesce(len(class_keys), 0)::INTEGER AS n_classes
FROM (
    SELECT *, list_transform(['model', 'saved_plots_dir', 'predictions_json'],
                             lambda key: if(json_type(report, key) = 'VARCHAR', report ->> key, NULL)) AS paths
    FROM sound_reports
)
