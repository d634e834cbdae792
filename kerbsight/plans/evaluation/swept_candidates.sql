-- uses: usable_boxes
SELECT *, setting / 100 AS max_iou, class_id AS rival_class
FROM (SELECT *, unnest([40, 50, 60, 70, 80, 90]) AS setting FROM usable_boxes WHERE score >= 0.001)
