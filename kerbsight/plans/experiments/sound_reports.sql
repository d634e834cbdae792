-- uses: run_artifacts
-- Each run's chosen report, if it is a JSON object, with its five headline numbers and five class lists.
SELECT run, report,
       list_transform(['precision', 'recall', 'f1_score', 'mAP_0.5', 'mAP_0.5_0.95'],
                      lambda key: try_cast((report -> ('/metrics_global/' || key))::VARCHAR AS DOUBLE)) AS stated,
       list_transform(['precision', 'recall', 'f1_score', 'ap50', 'ap'],
                      lambda key: list_transform(json_extract(json_extract(report, '/metrics_per_class/' || key), '$[*]'),
                                                 lambda v: try_cast(v::VARCHAR AS DOUBLE))) AS lists,
       json_keys(report, '/metrics_per_class/class_names') AS class_keys
FROM (SELECT *, if(json_valid(content), content, 'null')::JSON AS report FROM run_artifacts)
WHERE is_chosen AND kind = 'report' AND json_type(report) = 'OBJECT'
