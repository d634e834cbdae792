-- uses: label_lines
SELECT tokens[1] AS first_token, outcome, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM label_lines
WHERE len(tokens) > 0
GROUP BY ALL
