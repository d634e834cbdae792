-- The first projection line of every calibration file.
SELECT file_name, line_no, tokens, bad_token,
       CASE WHEN line_no IS NULL THEN 'absent'
            WHEN len(tokens) = 12 AND bad_token IS NULL THEN 'ok'
            ELSE 'malformed' END AS status
FROM (
    SELECT file_name,
           list_position(list_transform(lines, lambda l: starts_with(l, 'P2:')), true) - 1 AS line_no,
           regexp_extract_all(lines[line_no + 1], '[^ \t\v\f]+')[2:] AS tokens,
           list_filter(tokens, lambda t: NOT regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                         OR isfinite(try_cast(t AS DOUBLE)) IS NOT TRUE)[1] AS bad_token
    FROM (SELECT file_name, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM calib_files)
    WHERE file_name[-4:] = '.txt'
)
