-- uses: run_truth
SELECT setting, run, class_id, count(*) AS n_truth FROM run_truth GROUP BY ALL
