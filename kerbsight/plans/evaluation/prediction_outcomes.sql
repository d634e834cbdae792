-- Each distinct row of the prediction log, with its number of copies and its outcome.
SELECT *, count(*) AS copies,
       CASE WHEN category_id IS NULL AND bbox IS NULL AND score IS NULL THEN 'nothing_found'
            WHEN category_id IS NULL OR category_id NOT BETWEEN 0 AND 4 THEN 'bad_class'
            WHEN score IS NULL OR score NOT BETWEEN 0 AND 1 THEN 'bad_score'
            WHEN bbox IS NULL OR len(bbox) != 4 OR len(list_filter(bbox, lambda v: isfinite(v))) != 4 THEN 'bad_box'
            WHEN least(bbox[3], bbox[4]) <= 0 THEN 'no_area'
            ELSE 'ok' END AS outcome
FROM predictions
GROUP BY ALL
