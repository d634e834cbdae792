-- uses: usable_boxes
SELECT *, 0 AS setting, 0 AS match_class FROM usable_boxes WHERE score >= 0.25
