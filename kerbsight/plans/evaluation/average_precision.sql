-- uses: class_precision
SELECT run, class_id, n_truth, count(pred_id) AS n_predictions, ap50, ap75, ap50_95
FROM class_precision LEFT JOIN scored_boxes USING (run, class_id)
GROUP BY ALL
