-- uses: usable_boxes
SELECT *, unnest([0, 1]) AS setting, class_id AS match_class FROM usable_boxes
