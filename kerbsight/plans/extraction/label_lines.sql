-- uses: label_source, label_classes
-- Every line of every label file, with its tokens and its fate.
WITH lines AS (
    SELECT setting, file_name, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no,
           (FROM label_classes) AS classes
    FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM label_source)
    WHERE file_name[-4:] = '.txt'
),
checked AS (
    SELECT setting, file_name, line_no,
           regexp_extract_all(line, '[^ \t\v\f]+') AS tokens,
           list_position(classes, tokens[1]) - 1 AS class_id,
           list_filter(tokens[5:15], lambda t: NOT regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                               OR isfinite(try_cast(t AS DOUBLE)) IS NOT TRUE)[1] AS bad_token,
           len(tokens) >= 15 AND class_id IS NOT NULL AND bad_token IS NOT NULL AS is_bad
    FROM lines
)
SELECT *,
       CASE WHEN len(tokens) < 15 THEN 'short'
            WHEN class_id IS NULL THEN 'other_class'
            WHEN is_bad THEN 'bad_number'
            WHEN bool_or(is_bad) OVER (PARTITION BY setting, file_name) THEN 'quarantined'
            ELSE 'kept' END AS outcome
FROM checked
