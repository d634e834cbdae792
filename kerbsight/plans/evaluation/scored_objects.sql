-- uses: kept_objects
SELECT *, class_id AS match_class FROM kept_objects
