-- uses: object_finds
SELECT run, class_id, if(loc_z <= 0, -1, least(80, floor(loc_z / 10) * 10))::INTEGER AS band_m,
       count(*) AS n_truth, count(pred_id) AS n_found, count(pred_id) / count(*) AS recall,
       avg(score) AS mean_score, avg(iou) AS mean_iou
FROM object_finds
GROUP BY ALL
