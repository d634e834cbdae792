"""Per-epoch training progress metrics. All windows are partitioned by run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.functions.columns import exprs

_RUN_WINDOW = "OVER (PARTITION BY run)"
_CUMULATIVE_WINDOW = "OVER (PARTITION BY run ORDER BY epoch)"


def _with_running_best(epochs: DataFrame) -> DataFrame:
    best = f"max(if(map50_95 IS NULL, NULL, struct(map50_95, -epoch AS earliness))) {_CUMULATIVE_WINDOW} AS best"
    return epochs.selectExpr("*", best).selectExpr(
        "* EXCEPT (best)", "best.map50_95 AS best_map", "-best.earliness AS best_epoch"
    )


def _with_epoch_seconds(epochs: DataFrame) -> DataFrame:
    """Add each epoch's duration. Logged time accumulates from the last restart, so a decrease marks a resumed run."""
    return (
        epochs.selectExpr(
            "*", f"lag(time_s) IGNORE NULLS {_CUMULATIVE_WINDOW} AS previous_s"
        )
        .selectExpr("*", "previous_s IS NULL OR time_s < previous_s AS restarts")
        .selectExpr("*", "if(restarts, time_s, time_s - previous_s) AS epoch_seconds")
    )


def training_curves(epochs: DataFrame) -> DataFrame:
    """Return each epoch's losses and mAP, their change from the previous epoch, and the running best mAP."""
    losses = epochs.selectExpr(
        "run",
        "epoch",
        "map50_95",
        *(
            f"{split}_box_loss + {split}_cls_loss + {split}_dfl_loss AS {split}_loss"
            for split in ("train", "val")
        ),
    )
    delta_columns = {
        "delta_train_loss": "train_loss",
        "delta_val_loss": "val_loss",
        "delta_map": "map50_95",
    }
    deltas = (
        f"{column} - lag({column}) {_CUMULATIVE_WINDOW} AS {alias}"
        for alias, column in delta_columns.items()
    )
    return _with_running_best(losses.selectExpr("*", *deltas))


def best_epochs(epochs: DataFrame, near_best_ratio: float = 0.95) -> DataFrame:
    """Return each run's best, last and first near-best epoch, and the mAP gain in each half of training."""
    scored = epochs.filter("map50_95 IS NOT NULL").selectExpr(
        "run",
        "epoch",
        "map50_95 AS map",
        f"max(map50_95) {_RUN_WINDOW} AS peak",
        f"row_number() {_CUMULATIVE_WINDOW} = (count(*) {_RUN_WINDOW} + 1) DIV 2 AS is_halfway",
    )
    midpoint_map = "max(if(is_halfway, map, NULL))"
    return scored.groupBy("run").agg(
        *exprs(
            "count(*) AS n_epochs",
            "min(if(map = peak, epoch, NULL)) AS best_epoch",
            "max(map) AS best_map",
            "max(epoch) AS last_epoch",
            "max_by(map, epoch) AS last_map",
            f"min(if(map >= {near_best_ratio}D * peak, epoch, NULL)) AS near_best_epoch",
            f"{midpoint_map} - min_by(map, epoch) AS first_half_gain",
            f"max_by(map, epoch) - {midpoint_map} AS second_half_gain",
        )
    )


def training_time(epochs: DataFrame) -> DataFrame:
    """Return per-epoch, elapsed and total seconds for timed epochs. Each restart begins a new ``segment``."""
    return _with_epoch_seconds(epochs.filter("time_s IS NOT NULL")).selectExpr(
        "run",
        "epoch",
        f"int(count_if(restarts) {_CUMULATIVE_WINDOW}) AS segment",
        "epoch_seconds",
        f"sum(epoch_seconds) {_CUMULATIVE_WINDOW} AS elapsed_seconds",
        f"sum(epoch_seconds) {_RUN_WINDOW} AS total_seconds",
    )


def total_training_time(epochs: DataFrame) -> DataFrame:
    """Return total ``seconds`` per run across all restarts, or null if no epoch has a logged time."""
    return (
        _with_epoch_seconds(epochs)
        .groupBy("run")
        .agg(F.sum("epoch_seconds").alias("seconds"))
    )


def training_plateaus(epochs: DataFrame, patience: int = 10) -> DataFrame:
    """Find each run's first plateau (``patience`` epochs without a new best) and the cost and mAP gain after it."""
    plateau_epoch = f"min(if(epoch - best_epoch >= {int(patience)}, epoch, NULL)) {_RUN_WINDOW} AS plateau_epoch"
    runs = (
        _with_epoch_seconds(_with_running_best(epochs))
        .selectExpr("*", plateau_epoch)
        .groupBy("run", "plateau_epoch")
        .agg(
            *exprs(
                "max(if(epoch = plateau_epoch, best_map, NULL)) AS map_at_plateau",
                "sum(int(epoch > plateau_epoch)) AS epochs_after",
                "sum(int(epoch > plateau_epoch) * coalesce(epoch_seconds, 0)) AS seconds_after",
                "max(map50_95) AS peak",
            )
        )
    )
    return runs.filter("peak IS NOT NULL").selectExpr(
        "* EXCEPT (peak)", "peak - map_at_plateau AS gain_after"
    )
