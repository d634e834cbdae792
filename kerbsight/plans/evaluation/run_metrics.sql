-- uses: class_precision, precision_recall_f1
-- The macro metrics of every run, for the boxes that are scored.
SELECT r.run, n_images,
       coalesce(sum(n_truth), 0)::BIGINT AS n_truth,
       (SELECT count(*) FROM scored_boxes b WHERE b.run = r.run) AS n_predictions,
       any_value(score_pct) AS score_pct,
       avg(precision) AS precision, avg(recall) AS recall, avg(f1_score) AS f1_score,
       avg(ap50) AS map50, avg(ap50_95) AS map50_95
FROM (SELECT run, count(DISTINCT image_id) AS n_images FROM predictions GROUP BY run) r
LEFT JOIN (FROM class_precision JOIN precision_recall_f1 USING (run, class_id)) USING (run)
GROUP BY r.run, n_images
