WITH lines AS (
    SELECT config_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM dataset_configs)
),
entries AS (
    SELECT config_name, line_no,
           regexp_matches(line, '^[[:space:]]') AS indented,
           regexp_extract(line, '^[[:space:]]*([^:]*?)[[:space:]]*:', 1) AS key,
           regexp_extract(line, ':[[:space:]]*(.*?)[[:space:]]*$', 1) AS raw,
           if(regexp_full_match(raw, '".*"|''.*'''), raw[2:-2], raw) AS value
    FROM lines
    WHERE NOT regexp_full_match(line, '[[:space:]]*(#.*)?')
),
folders AS (
    SELECT config_name,
           nullif(arg_max(value, line_no) FILTER (key = 'train'), '') AS train_path,
           nullif(arg_max(value, line_no) FILTER (key = 'val'), '') AS val_path,
           nullif(arg_max(value, line_no) FILTER (key = 'test'), '') AS test_path
    FROM entries
    WHERE NOT indented
    GROUP BY ALL
),
classes AS (
    SELECT config_name, try_cast(e.key AS INTEGER) AS class_id, arg_max(e.value, e.line_no) AS class_name
    FROM entries e
    ASOF JOIN (FROM entries WHERE NOT indented) heading USING (config_name, line_no)
    WHERE e.indented AND heading.key = 'names' AND regexp_full_match(e.key, '\d{1,9}')
    GROUP BY ALL
)
SELECT * FROM classes JOIN folders USING (config_name)
