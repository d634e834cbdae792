-- uses: scored_boxes, scored_objects
SELECT * EXCLUDE (w, h, areas), w * h AS shared, areas - w * h AS united
FROM (
    SELECT b.*, object_idx, o.class_id AS true_class_id, b.match_class = o.match_class AS may_match,
           least(b.bbox_left + bbox_width, bbox_right) - greatest(b.bbox_left, o.bbox_left) AS w,
           least(b.bbox_top + bbox_height, bbox_bottom) - greatest(b.bbox_top, o.bbox_top) AS h,
           bbox_width * bbox_height + (bbox_right - o.bbox_left) * (bbox_bottom - o.bbox_top) AS areas
    FROM scored_boxes b JOIN scored_objects o USING (setting, image_id)
)
WHERE w > 0 AND h > 0
