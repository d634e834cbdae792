-- uses: ranked_matches, class_truth
SELECT DISTINCT setting, run, class_id, iou_pct, score, n_truth,
       count(*) FILTER (is_true) OVER down_to_here AS tp,
       count(*) FILTER (NOT is_true) OVER down_to_here AS fp
FROM ranked_matches JOIN class_truth USING (setting, run, class_id)
WINDOW down_to_here AS (PARTITION BY setting, run, class_id, iou_pct ORDER BY score DESC)
