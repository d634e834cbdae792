-- uses: confident_matches, run_truth
SELECT run, image_id, coalesce(any_value(n), 0) AS n_truth,
       count(*) FILTER (is_true) AS tp, count(*) FILTER (NOT is_true) AS fp
FROM (SELECT DISTINCT run, image_id FROM predictions)
LEFT JOIN (SELECT image_id, count(*) AS n FROM scored_objects GROUP BY ALL) USING (image_id)
LEFT JOIN confident_matches USING (run, image_id)
GROUP BY ALL
