-- uses: kept_objects
SELECT *, 0 AS match_class FROM kept_objects
