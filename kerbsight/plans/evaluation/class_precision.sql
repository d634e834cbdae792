-- uses: curve_points
-- The 101-level average precisions. A level that no point reaches adds nothing to the sums.
WITH levels AS (
    SELECT setting, run, class_id, iou_pct, level, max(precision) AS best
    FROM (
        SELECT *, unnest(range(101)) AS level
        FROM (SELECT * EXCLUDE (score, fp), max(tp / (tp + fp)) AS precision FROM curve_points GROUP BY ALL)
    )
    WHERE 100 * tp >= level * n_truth
    GROUP BY ALL
)
SELECT setting, run, class_id, n_truth,
       coalesce(sum(best) FILTER (iou_pct = 50), 0) / 101 AS ap50,
       coalesce(sum(best) FILTER (iou_pct = 75), 0) / 101 AS ap75,
       coalesce(sum(best), 0) / 1010 AS ap50_95
FROM class_truth LEFT JOIN levels USING (setting, run, class_id)
GROUP BY ALL
