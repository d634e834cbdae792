-- uses: sound_reports
SELECT run, (i - 1)::INTEGER AS class_id, report ->> ('/metrics_per_class/class_names/' || (i - 1)) AS class_name,
       lists[1][i] AS precision, lists[2][i] AS recall, lists[3][i] AS f1_score,
       lists[4][i] AS ap50, lists[5][i] AS ap50_95
FROM (SELECT *, generate_subscripts(class_keys, 1) AS i FROM sound_reports)
WHERE list_sort(class_keys) = list_sort(range(len(class_keys))::VARCHAR[])
  AND len(list_filter(lists, lambda l: len(l) = len(class_keys))) = 5
