-- uses: greedy_matches
-- Matches with the size band as the setting.
SELECT CASE WHEN area < 1024 THEN 'small' WHEN area < 9216 THEN 'medium' ELSE 'large' END AS setting, *
FROM (
    SELECT run, m.class_id, iou_pct, score, is_true,
           if(is_true, (bbox_right - o.bbox_left) * (bbox_bottom - o.bbox_top),
              greatest(bbox_width, 0) * greatest(bbox_height, 0)) AS area
    FROM greedy_matches m LEFT JOIN scored_objects o USING (image_id, object_idx)
)
