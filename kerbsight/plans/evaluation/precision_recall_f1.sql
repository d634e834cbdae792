-- uses: confidence_curves
WITH near_best AS (
    SELECT run, score_pct, avg(f1_score) AS macro_f1
    FROM confidence_curves
    GROUP BY run, score_pct
    QUALIFY macro_f1 >= max(macro_f1) OVER (PARTITION BY run) - 1e-12
)
SELECT * FROM confidence_curves
JOIN (SELECT DISTINCT ON (run) * FROM near_best ORDER BY run, score_pct) USING (run, score_pct)
