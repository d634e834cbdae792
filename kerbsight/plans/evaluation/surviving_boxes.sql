-- uses: candidate_boxes
-- Greedy suppression. A box that no open box covers is kept, and each step closes the boxes that such a box covers.
WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, pred_id, setting) AS place FROM candidate_boxes
),
covers AS (
    SELECT a.place AS better, b.place AS worse
    FROM ranked a
    JOIN ranked b USING (setting, run, image_id, rival_class),
    LATERAL (
        SELECT least(a.bbox_left + a.bbox_width, b.bbox_left + b.bbox_width) - greatest(a.bbox_left, b.bbox_left) AS w,
               least(a.bbox_top + a.bbox_height, b.bbox_top + b.bbox_height) - greatest(a.bbox_top, b.bbox_top) AS h
    )
    WHERE a.place < b.place AND w > 0 AND h > 0
      AND w * h / (a.bbox_width * a.bbox_height + b.bbox_width * b.bbox_height - w * h) > a.max_iou
),
steps AS (
    SELECT better, worse, better NOT IN (SELECT worse FROM covers) AS closes FROM covers
    UNION ALL
    (
        WITH closed AS (SELECT worse FROM steps WHERE closes),
             remaining AS (FROM steps WHERE better NOT IN (FROM closed) AND worse NOT IN (FROM closed))
        SELECT better, worse, better NOT IN (SELECT worse FROM remaining) FROM remaining
    )
),
kept AS (FROM ranked WHERE place NOT IN (SELECT worse FROM steps WHERE closes)),
blamed AS (SELECT min(better) AS place FROM covers WHERE better IN (SELECT place FROM kept) GROUP BY worse)
SELECT kept.* EXCLUDE (place), coalesce(n, 0) AS n_suppressed,
       row_number() OVER (PARTITION BY setting, run, image_id ORDER BY place)::INTEGER AS det_rank
FROM kept LEFT JOIN (SELECT place, count(*) AS n FROM blamed GROUP BY place) USING (place)
