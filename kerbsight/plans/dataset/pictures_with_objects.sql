-- uses: clean_objects
-- The pictures that a split deals out.
SELECT file_name, count(*) AS n_objects FROM clean_objects WHERE class != 'None' GROUP BY file_name
