-- uses: training_epochs
SELECT run, epoch, count(*) FILTER (restarts) OVER so_far::INTEGER AS segment, epoch_seconds,
       sum(epoch_seconds) OVER so_far AS elapsed_seconds, sum(epoch_seconds) OVER (PARTITION BY run) AS total_seconds
FROM (
    SELECT *, coalesce(time_s < previous, true) AS restarts, if(restarts, time_s, time_s - previous) AS epoch_seconds
    FROM (
        SELECT *, lag(time_s) OVER (PARTITION BY run ORDER BY epoch) AS previous
        FROM training_epochs
        WHERE time_s IS NOT NULL
    )
)
WINDOW so_far AS (PARTITION BY run ORDER BY epoch)
