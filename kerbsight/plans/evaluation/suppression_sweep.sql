-- uses: candidate_boxes = swept_candidates, scored_boxes = final_boxes, scored_objects = swept_objects, class_precision
WITH scores AS (
    SELECT run, setting, avg(ap50) AS map50, avg(ap50) >= max(avg(ap50)) OVER (PARTITION BY run) - 1e-12 AS near_best
    FROM class_precision
    GROUP BY run, setting
)
SELECT run, setting AS nms_pct, coalesce(n, 0) AS n_kept, map50,
       row_number() OVER (PARTITION BY run ORDER BY near_best DESC, setting) = 1 AS is_best
FROM scores LEFT JOIN (SELECT run, setting, count(*) AS n FROM scored_boxes GROUP BY ALL) USING (run, setting)
