-- uses: usable_boxes
SELECT *, 0 AS setting, 0.7::DOUBLE AS max_iou, class_id AS rival_class FROM usable_boxes WHERE score >= 0.001
