-- uses: label_source = both_label_sources, scored_boxes = twice_scored_boxes, class_precision
SELECT run, class_id,
       coalesce(b.n_truth, 0) AS n_truth_before, coalesce(a.n_truth, 0) AS n_truth_after,
       b.ap50 AS ap50_before, a.ap50 AS ap50_after, b.ap50_95 AS ap50_95_before, a.ap50_95 AS ap50_95_after
FROM (FROM class_precision WHERE setting = 0) b
FULL JOIN (FROM class_precision WHERE setting = 1) a USING (run, class_id)
