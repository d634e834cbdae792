-- uses: greedy_matches
SELECT * FROM greedy_matches WHERE iou_pct = 50 AND score >= 0.25
