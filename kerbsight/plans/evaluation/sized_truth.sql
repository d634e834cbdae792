-- uses: run_truth
-- Truth counts with the size band as the setting.
SELECT CASE WHEN area < 1024 THEN 'small' WHEN area < 9216 THEN 'medium' ELSE 'large' END AS setting,
       run, class_id, count(*) AS n_truth
FROM (
    SELECT run, class_id, greatest(bbox_right - bbox_left, 0) * greatest(bbox_bottom - bbox_top, 0) AS area FROM run_truth
)
GROUP BY ALL
