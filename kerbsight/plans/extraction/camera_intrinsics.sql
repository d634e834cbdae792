-- uses: projection_lines
SELECT file_name[:-5] AS image_id, status, p[1] AS fx, p[6] AS fy, p[3] AS cx, p[7] AS cy
FROM (SELECT *, if(status = 'ok', try_cast(tokens AS DOUBLE[]), NULL) AS p FROM projection_lines)
