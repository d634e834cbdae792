-- uses: run_artifacts
SELECT run, kind, chosen.path, count(*) AS n_copies, count(DISTINCT f.content) AS n_versions,
       sum(if(NOT f.is_chosen AND f.content = chosen.content, strlen(f.content), 0))::BIGINT AS redundant_bytes
FROM run_artifacts f JOIN (FROM run_artifacts WHERE is_chosen) chosen USING (run, kind)
GROUP BY ALL
