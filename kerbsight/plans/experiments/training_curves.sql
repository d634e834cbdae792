-- uses: training_epochs
WITH curves AS (
    SELECT *,
           train_loss - lag(train_loss) OVER so_far AS delta_train_loss,
           val_loss - lag(val_loss) OVER so_far AS delta_val_loss,
           map50_95 - lag(map50_95) OVER so_far AS delta_map,
           max(map50_95) OVER so_far AS best_map
    FROM (
        SELECT run, epoch, map50_95, train_box_loss + train_cls_loss + train_dfl_loss AS train_loss,
               val_box_loss + val_cls_loss + val_dfl_loss AS val_loss
        FROM training_epochs
    )
    WINDOW so_far AS (PARTITION BY run ORDER BY epoch)
)
SELECT * FROM curves
LEFT JOIN (SELECT run, map50_95 AS best_map, min(epoch) AS best_epoch FROM curves GROUP BY 1, 2) USING (run, best_map)
