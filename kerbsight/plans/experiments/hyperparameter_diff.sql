-- uses: run_arguments
SELECT experiment_id, arg_key, n_runs, n_runs - count(*) AS n_absent, list_sort(list(DISTINCT arg_value)) AS arg_values,
       n_runs = count(*) AND count(DISTINCT arg_value) = 1 AS is_shared
FROM (
    SELECT *, count(DISTINCT run) OVER (PARTITION BY experiment_id) AS n_runs
    FROM (SELECT DISTINCT experiment_id, run FROM experiment_runs) JOIN run_arguments USING (run)
)
GROUP BY 1, 2, 3
