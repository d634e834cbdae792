-- uses: image_scores, camera_intrinsics
SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(n_truth, 0) AS recall,
       sum(tp) OVER elsewhere / nullif(sum(n_truth) OVER elsewhere, 0) AS recall_elsewhere
FROM (
    SELECT run, fx, fy, cx, cy, count(*) AS n_images,
           sum(n_truth)::BIGINT AS n_truth, sum(tp)::BIGINT AS tp, sum(fp)::BIGINT AS fp
    FROM image_scores JOIN camera_intrinsics USING (image_id)
    WHERE status = 'ok'
    GROUP BY ALL
)
WINDOW elsewhere AS (PARTITION BY run ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
