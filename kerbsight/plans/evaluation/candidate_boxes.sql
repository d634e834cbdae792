-- uses: usable_boxes
-- The boxes to suppress. Those with one rival_class compete, at the threshold of their setting.
SELECT *, 70 AS setting, 0.7::DOUBLE AS max_iou, class_id AS rival_class FROM usable_boxes
