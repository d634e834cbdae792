-- uses: image_scores
SELECT run, image_id, row_number() OVER (PARTITION BY run ORDER BY fp + fn DESC, fn DESC, image_id)::INTEGER AS place,
       tp, fp, fn, fp + fn AS n_errors
FROM (SELECT *, n_truth - tp AS fn FROM image_scores)
WHERE fp + fn > 0
QUALIFY place <= 20
