-- uses: confident_matches
WITH explained AS (
    SELECT m.run, m.class_id, m.pred_id, m.score,
           CASE WHEN bool_or(may_match AND 100 * shared >= 50 * united) THEN 'duplicate'
                WHEN bool_or(100 * shared >= 50 * united) THEN 'wrong_class'
                WHEN bool_or(may_match AND 100 * shared >= 10 * united) THEN 'poor_box'
                WHEN bool_or(100 * shared >= 10 * united) THEN 'wrong_class_and_box'
                ELSE 'background' END AS error_type
    FROM confident_matches m LEFT JOIN box_overlaps USING (pred_id)
    WHERE NOT is_true
    GROUP BY ALL
)
SELECT run, class_id, error_type, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY run, class_id) AS share, avg(score) AS mean_score
FROM explained
GROUP BY run, class_id, error_type
