-- Every log, argument file and report, and whether it is its run's chosen copy.
SELECT *, row_number() OVER (PARTITION BY run, kind ORDER BY len(string_split(path, '/')), path) = 1 AS is_chosen
FROM (
    SELECT *, split_part(path, '/', 1) AS run,
           CASE WHEN regexp_matches(path, '/results\.csv[^/]*$') THEN 'log'
                WHEN ends_with(path, '/args.yaml') THEN 'args'
                WHEN regexp_matches(path, '/metrics\.(json|txt)$') THEN 'report' END AS kind
    FROM run_files
)
WHERE kind IS NOT NULL
