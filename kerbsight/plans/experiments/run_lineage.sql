-- uses: training_epochs, run_arguments
WITH RECURSIVE runs AS (
    SELECT run, coalesce(n, 0) AS n_epochs,
           if(p[-2] = 'weights' AND p[-1] != '' AND p[-3] != run AND p[-3] IN (SELECT run FROM run_artifacts),
              p[-3], NULL) AS parent_run
    FROM (SELECT DISTINCT run FROM run_artifacts)
    LEFT JOIN (SELECT run, count(*) AS n FROM training_epochs GROUP BY run) USING (run)
    LEFT JOIN (
        SELECT run, regexp_split_to_array(arg_value, '[/\\]') AS p FROM run_arguments WHERE arg_key = 'model'
    ) USING (run)
),
chains AS (
    SELECT run, [run] AS visited, parent_run AS upcoming, n_epochs AS total FROM runs
    UNION ALL
    SELECT c.run, list_append(visited, r.run), r.parent_run, total + r.n_epochs
    FROM chains c JOIN runs r ON r.run = upcoming
    WHERE NOT list_contains(visited, r.run)
)
SELECT r.run, parent_run, visited[-1] AS root_run, (len(visited) - 1)::INTEGER AS depth, total AS total_epochs,
       (SELECT count(*) - 1 FROM chains d WHERE d.visited[-1] = r.run) AS n_descendants
FROM runs r LEFT JOIN (FROM chains WHERE upcoming IS NULL) USING (run)
