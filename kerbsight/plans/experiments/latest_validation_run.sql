SELECT project, path AS saved_plots_dir, modified_at,
       if(predictions_text IS NULL, NULL, path || '/predictions.json') AS predictions_json
FROM (SELECT DISTINCT project FROM validation_folders)
LEFT JOIN (
    SELECT DISTINCT ON (project) *
    FROM validation_folders
    WHERE starts_with(dir_name, 'val')
    ORDER BY project, modified_at DESC, path DESC
) USING (project)
