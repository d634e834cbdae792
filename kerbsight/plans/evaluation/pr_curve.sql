-- uses: curve_points
SELECT run, class_id, score, n_truth, tp, fp, tp / (tp + fp) AS precision, tp / n_truth AS recall,
       max(tp / (tp + fp)) OVER (PARTITION BY run, class_id ORDER BY score) AS best_precision
FROM curve_points
WHERE iou_pct = 50
