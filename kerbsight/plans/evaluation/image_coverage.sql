-- uses: prediction_outcomes
-- The exact counts that approx_image_coverage estimates.
SELECT coalesce(day, 'ALL') AS scored_day, coalesce(category_id, -1) AS class_id,
       count(*) AS n_predictions, count(DISTINCT image_id) AS n_images
FROM (SELECT *, strftime(make_timestamp(epoch_us(scored_at)), '%Y-%m-%d') AS day FROM prediction_outcomes)
WHERE outcome IN ('ok', 'no_area') AND score >= 0.25
GROUP BY CUBE (day, category_id)
HAVING count(*) > 0
