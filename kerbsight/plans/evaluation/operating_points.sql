-- uses: pr_curve
SELECT DISTINCT ON (t.run, t.class_id, target_pct)
       t.run, t.class_id, target_pct, score AS min_score, precision, coalesce(recall, 0) AS recall
FROM (SELECT run, class_id, unnest([80, 90, 95]) AS target_pct FROM class_truth) t
LEFT JOIN pr_curve p ON p.run = t.run AND p.class_id = t.class_id AND 100 * tp >= target_pct * (tp + fp)
ORDER BY t.run, t.class_id, target_pct, tp DESC, score DESC
