-- uses: clean_objects
SELECT file_name, image_id, image_width, image_height, fx, fy, cx, cy,
       count(*) FILTER (class != 'None')::INTEGER AS n_objects
FROM clean_objects
GROUP BY ALL
