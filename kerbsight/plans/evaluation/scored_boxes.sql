-- uses: usable_boxes
-- The boxes to match. A box can take the objects of its own setting and match_class.
SELECT *, 0 AS setting, class_id AS match_class FROM usable_boxes
