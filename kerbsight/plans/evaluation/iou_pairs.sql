-- uses: box_overlaps
SELECT pred_id, object_idx, run, image_id, class_id, true_class_id, shared / united AS iou
FROM box_overlaps
WHERE 100 * shared >= 10 * united
