-- uses: usable_boxes
WITH RECURSIVE boxes AS (FROM usable_boxes WHERE score >= 0.25),
links AS (
    SELECT a.pred_id, b.pred_id AS partner
    FROM boxes a
    JOIN boxes b USING (image_id, class_id),
    LATERAL (
        SELECT least(a.bbox_left + a.bbox_width, b.bbox_left + b.bbox_width) - greatest(a.bbox_left, b.bbox_left) AS w,
               least(a.bbox_top + a.bbox_height, b.bbox_top + b.bbox_height) - greatest(a.bbox_top, b.bbox_top) AS h
    )
    WHERE w > 0 AND h > 0
      AND 100 * (w * h) >= 50 * (a.bbox_width * a.bbox_height + b.bbox_width * b.bbox_height - w * h)
),
reached AS (
    SELECT pred_id, pred_id AS origin FROM boxes WHERE pred_id NOT IN (SELECT pred_id FROM links WHERE partner < pred_id)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (pred_id)
)
SELECT first_pred_id, image_id, class_id, count(*) AS n_boxes, count(DISTINCT run) AS n_runs, n_scoring_runs,
       sum(score * bbox_left) / sum(score) AS bbox_left, sum(score * bbox_top) / sum(score) AS bbox_top,
       sum(score * bbox_width) / sum(score) AS bbox_width, sum(score * bbox_height) / sum(score) AS bbox_height
FROM boxes
JOIN (SELECT pred_id, min(origin) AS first_pred_id FROM reached GROUP BY ALL) USING (pred_id)
JOIN (SELECT image_id, count(DISTINCT run) AS n_scoring_runs FROM predictions GROUP BY ALL) USING (image_id)
GROUP BY ALL
