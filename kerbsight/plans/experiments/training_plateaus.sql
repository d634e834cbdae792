-- uses: training_curves, training_time
WITH stalls AS (
    SELECT run, min(epoch) AS plateau_epoch, arg_min(best_map, epoch) AS map_at_plateau
    FROM training_curves
    WHERE epoch - best_epoch >= 10
    GROUP BY run
)
SELECT *
FROM (SELECT DISTINCT run FROM training_epochs WHERE map50_95 IS NOT NULL)
LEFT JOIN (
    SELECT run, plateau_epoch, map_at_plateau,
           count(*) FILTER (epoch > plateau_epoch) AS epochs_after,
           coalesce(sum(epoch_seconds) FILTER (epoch > plateau_epoch), 0) AS seconds_after,
           max(map50_95) - map_at_plateau AS gain_after
    FROM stalls JOIN training_epochs USING (run) LEFT JOIN training_time USING (run, epoch)
    GROUP BY 1, 2, 3
) USING (run)
