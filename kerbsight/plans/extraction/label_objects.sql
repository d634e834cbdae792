-- uses: kept_objects
SELECT * EXCLUDE (setting) FROM kept_objects
