-- uses: box_overlaps
-- One-to-one matching: in turn, each box takes the first of its wishes that is still free.
WITH RECURSIVE wishes AS (
    SELECT setting, run, image_id, iou_pct, pred_id,
           list(object_idx ORDER BY shared / united DESC, object_idx) AS wanted,
           row_number() OVER (PARTITION BY setting, run, image_id, iou_pct ORDER BY score DESC, pred_id) AS turn
    FROM (SELECT *, unnest(range(50, 100, 5)) AS iou_pct FROM box_overlaps WHERE may_match)
    WHERE 100 * shared >= iou_pct * united
    GROUP BY setting, run, image_id, iou_pct, pred_id, score
),
turns AS (
    SELECT * EXCLUDE (wanted), wanted[1] AS object_idx, [wanted[1]] AS taken FROM wishes WHERE turn = 1
    UNION ALL
    SELECT w.* EXCLUDE (wanted),
           list_filter(wanted, lambda idx: NOT list_contains(taken, idx))[1] AS choice,
           if(choice IS NULL, taken, list_append(taken, choice))
    FROM turns t
    JOIN wishes w
      ON w.setting = t.setting AND w.run = t.run AND w.image_id = t.image_id AND w.iou_pct = t.iou_pct
     AND w.turn = t.turn + 1
)
SELECT b.*, object_idx, object_idx IS NOT NULL AS is_true
FROM (SELECT *, unnest(range(50, 100, 5))::INTEGER AS iou_pct FROM scored_boxes) b
LEFT JOIN turns USING (setting, pred_id, iou_pct)
