-- uses: greedy_matches, class_truth
SELECT * EXCLUDE (n_truth),
       n_truth - tp AS fn,
       if(tp = 0, 0, tp / (tp + fp)) AS precision,
       tp / n_truth AS recall,
       if(tp = 0, 0, 2 * precision * recall / (precision + recall)) AS f1_score
FROM (
    SELECT t.run, t.class_id, score_pct, n_truth, count(*) FILTER (is_true) AS tp, count(*) FILTER (NOT is_true) AS fp
    FROM (SELECT *, unnest(range(101))::INTEGER AS score_pct FROM class_truth) t
    LEFT JOIN (FROM greedy_matches WHERE iou_pct = 50) m
      ON m.run = t.run AND m.class_id = t.class_id AND score >= score_pct / 100
    GROUP BY ALL
)
