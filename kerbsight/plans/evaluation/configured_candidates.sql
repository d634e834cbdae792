-- uses: usable_boxes, run_arguments
-- The boxes to suppress under each run's own settings.
WITH settings AS (
    SELECT run,
           any_value(number) FILTER (arg_key = 'conf' AND number BETWEEN 0 AND 1) AS conf,
           any_value(number) FILTER (arg_key = 'iou' AND number BETWEEN 0 AND 1) AS iou,
           any_value(number) FILTER (arg_key = 'max_det' AND number > 0 AND regexp_full_match(arg_value, '\d+')) AS cap,
           bool_or(arg_key = 'agnostic_nms' AND arg_value = 'true') AS agnostic
    FROM (
        SELECT *, if(regexp_full_match(arg_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
                     try_cast(arg_value AS DOUBLE), NULL) AS number
        FROM run_arguments
    )
    GROUP BY ALL
)
SELECT b.*, 0 AS setting, coalesce(iou, 0.7) AS max_iou, if(agnostic, 0, class_id) AS rival_class,
       coalesce(cap, 300) AS max_det
FROM usable_boxes b LEFT JOIN settings USING (run)
WHERE score >= coalesce(conf, 0.001)
