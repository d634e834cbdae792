-- uses: label_objects
SELECT *, unnest([40, 50, 60, 70, 80, 90]) AS setting, class_id AS match_class FROM label_objects
