-- uses: run_artifacts
WITH lines AS (
    SELECT run, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM run_artifacts)
    WHERE is_chosen AND kind = 'args'
)
SELECT run, split_part(line, ':', 1) AS arg_key,
       arg_max(if(regexp_full_match(raw, '".*"|''.*'''), raw[2:-2], raw), line_no) AS arg_value
FROM (SELECT *, regexp_extract(line, ':[[:space:]]*(.*?)[[:space:]]*$', 1) AS raw FROM lines)
WHERE regexp_matches(line, '^[A-Za-z0-9_]+:( |$)')
GROUP BY ALL
