"""Forecast a training run's final accuracy from its early epochs and hyperparameters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbsight.functions.columns import exprs, named_exprs
from kerbsight.functions.text import to_number
from kerbsight.models.linear import clamp_expr, cross_val_predict
from kerbsight.operators.experiments.artifacts import pivot_arguments

EARLY_EPOCH = 10
FINISHED_EPOCH = 20

_SLOPE = clamp_expr("slope", -0.1, 0.1)
_LOG_PLAN = clamp_expr("ln(epochs / 100)", -3, 3)
FEATURES = {
    "early_map": clamp_expr("early_map", 0, 1),
    "slope": _SLOPE,
    "recent_gain": clamp_expr("late_map - middle_map", -0.3, 0.3),
    "peak_above_recent": clamp_expr("early_map - late_map", 0, 0.3),
    "learning_rate_left": clamp_expr(
        "try_divide(late_rate, peak_rate)", 0, 1, missing=1
    ),
    "log_planned_epochs": _LOG_PLAN,
    "slope_times_plan": f"{_SLOPE} * {_LOG_PLAN}",
    "frozen_layers": "(freeze > 0) IS TRUE",
}


def forecast_final_accuracy(epochs: DataFrame, arguments: DataFrame) -> DataFrame:
    """Return the early, overall and predicted best mAP50-95 of each run that reached :data:`FINISHED_EPOCH`.

    The model is fitted on other runs and predicts the gain after :data:`EARLY_EPOCH`, so the forecast falls back to
    the early value when there are no other runs.
    """
    early_filter = f"FILTER (WHERE epoch <= {EARLY_EPOCH})"
    middle_filter = (
        f"FILTER (WHERE epoch > {EARLY_EPOCH - 7} AND epoch <= {EARLY_EPOCH - 3})"
    )
    late_filter = f"FILTER (WHERE epoch > {EARLY_EPOCH - 3} AND epoch <= {EARLY_EPOCH})"
    agg_exprs = exprs(
        "max(epoch) AS last_epoch",
        "max(map50_95) AS best_map",
        f"max(map50_95) {early_filter} AS early_map",
        f"try_divide(covar_pop(map50_95, epoch) {early_filter}, var_pop(epoch) {early_filter}) AS slope",
        f"avg(map50_95) {middle_filter} AS middle_map",
        f"avg(map50_95) {late_filter} AS late_map",
        f"max(lr_pg1) {early_filter} AS peak_rate",
        f"min(lr_pg1) {late_filter} AS late_rate",
    )
    settings = pivot_arguments(arguments, "epochs", "freeze")
    runs = (
        epochs.filter("map50_95 IS NOT NULL")
        .groupBy("run")
        .agg(*agg_exprs)
        .filter(f"early_map IS NOT NULL AND last_epoch >= {FINISHED_EPOCH}")
        .join(
            settings.withColumns(
                named_exprs(epochs=to_number("epochs"), freeze=to_number("freeze"))
            ),
            "run",
            "left",
        )
    )
    scored = cross_val_predict(
        runs, "run", FEATURES, clamp_expr("best_map - early_map", 0, 1), ridge=1e-3
    )
    forecast = expr(clamp_expr("early_map + greatest(prediction, 0D)", 0, 1)).alias(
        "predicted_map"
    )
    return scored.select("run", "early_map", "best_map", forecast)
