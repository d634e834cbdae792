-- uses: training_epochs
SELECT run, len(maps) AS n_epochs,
       epochs[list_position(maps, peak)] AS best_epoch, peak AS best_map,
       epochs[-1] AS last_epoch, maps[-1] AS last_map,
       epochs[list_position(list_transform(maps, lambda m: m >= 0.95 * peak), true)] AS near_best_epoch,
       maps[(len(maps) + 1) // 2] - maps[1] AS first_half_gain,
       maps[-1] - maps[(len(maps) + 1) // 2] AS second_half_gain
FROM (
    SELECT run, list(epoch ORDER BY epoch) AS epochs, list(map50_95 ORDER BY epoch) AS maps, max(map50_95) AS peak
    FROM training_epochs
    WHERE map50_95 IS NOT NULL
    GROUP BY run
)
