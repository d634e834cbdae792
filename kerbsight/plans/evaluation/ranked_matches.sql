-- uses: greedy_matches
-- The matches that curves are drawn from, one curve per setting, run, class and threshold.
SELECT * FROM greedy_matches
