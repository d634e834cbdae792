-- uses: scored_objects
-- The objects of all the images that each run has a row for.
SELECT * FROM (SELECT DISTINCT run, image_id FROM predictions) JOIN scored_objects USING (image_id)
