"""Comparisons between the runs of an experiment. Duplicate rows in the experiment table are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from kerbsight.functions.columns import exprs
from kerbsight.operators.experiments.artifacts import pivot_arguments, epoch_counts
from kerbsight.operators.experiments.progress import total_training_time
from kerbsight.operators.ordering import rank_with_ties, aggregate_with_medians
from kerbsight.operators.skew import allow_skew_split
from kerbsight.storage import checkpoint

PAIR_KEYS = ("experiment_id", "baseline_run", "variant_run")
_ACCURACY_COLUMNS = (
    "baseline_map",
    "variant_map",
    "baseline_f1",
    "variant_f1",
    "delta_map",
    "delta_f1",
)


def run_pairs(experiment_runs: DataFrame, kind: str | None = None) -> DataFrame:
    """Return every baseline-variant pair within each experiment, optionally filtered by experiment ``kind``."""
    selected_runs = (
        experiment_runs if kind is None else experiment_runs.filter(col("kind") == kind)
    )
    baselines, variants = (
        selected_runs.filter(f"arm = '{arm}'")
        .selectExpr("experiment_id", f"run AS {arm}_run")
        .distinct()
        for arm in ("baseline", "variant")
    )
    return baselines.join(variants, "experiment_id")


def _join_both_arms(pairs: DataFrame, run_attributes: DataFrame) -> DataFrame:
    """Join ``run_attributes`` (one row per run) to each pair as ``baseline_*`` and ``variant_*`` columns.

    Checkpointing first avoids reparsing files and lets adaptive execution split partitions skewed by a shared baseline.
    """
    run_attributes = checkpoint(run_attributes)
    for arm in ("baseline", "variant"):
        pairs = pairs.join(
            run_attributes.toDF(*(f"{arm}_{name}" for name in run_attributes.columns)),
            f"{arm}_run",
            "left",
        )
    return pairs


def _compare(
    pairs: DataFrame, metrics: DataFrame, *extra_attributes: DataFrame
) -> DataFrame:
    run_attributes = metrics.selectExpr("run", "map50_95 AS map", "f1_score AS f1")
    for attributes in extra_attributes:
        run_attributes = run_attributes.join(attributes, "run", "full")
    deltas = (
        "variant_map - baseline_map AS delta_map",
        "variant_f1 - baseline_f1 AS delta_f1",
    )
    return _join_both_arms(pairs, run_attributes).selectExpr("*", *deltas)


def compare_runs(pairs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute the change in mAP50-95 and F1 from baseline to variant. ``metrics`` must have one row per run."""
    return _compare(pairs, metrics).select(*PAIR_KEYS, *_ACCURACY_COLUMNS)


def epoch_ablation(
    experiment_runs: DataFrame, metrics: DataFrame, epochs: DataFrame
) -> DataFrame:
    """Compute the accuracy gain from longer training, in total and per added epoch. Epoch counts come from the logs."""
    comparisons = _compare(
        run_pairs(experiment_runs, "epoch_ablation"),
        metrics,
        epoch_counts(epochs).toDF("run", "epochs"),
    )
    counts = (
        f"coalesce({arm}_epochs, 0) AS {arm}_epochs" for arm in ("baseline", "variant")
    )
    map_per_epoch = "try_divide(delta_map, variant_epochs - baseline_epochs)"
    return comparisons.withColumn("map_per_epoch", expr(map_per_epoch)).selectExpr(
        *PAIR_KEYS, *counts, *_ACCURACY_COLUMNS, "map_per_epoch"
    )


def transfer_comparison(
    experiment_runs: DataFrame,
    metrics: DataFrame,
    epochs: DataFrame,
    arguments: DataFrame,
) -> DataFrame:
    """Compare each fine-tuned run's accuracy and training time with its baseline."""
    transfer_args = pivot_arguments(arguments, "model", "freeze")
    return _compare(
        run_pairs(experiment_runs, "transfer"),
        metrics,
        total_training_time(epochs),
        transfer_args,
    ).selectExpr(
        *PAIR_KEYS,
        "variant_model AS start_weights",
        "variant_freeze AS frozen_layers",
        *_ACCURACY_COLUMNS,
        "baseline_seconds",
        "variant_seconds",
    )


def model_leaderboard(
    experiment_runs: DataFrame, metrics: DataFrame, model_specs: DataFrame
) -> DataFrame:
    """Rank the runs of each architecture experiment by mAP50-95 and add model size and cost. Ties share a rank."""
    runs = experiment_runs.filter("kind = 'architecture'").select(
        "experiment_id", "run", "model"
    )
    scored = (
        runs.distinct()
        .join(allow_skew_split(metrics, "run"), "run", "left")
        .join(model_specs, "model", "left")
    )
    ranked = rank_with_ties(
        scored, ["experiment_id"], "map50_95", largest_group=runs.count()
    )
    return ranked.selectExpr(
        "experiment_id",
        "run",
        "model",
        "params",
        "gflops",
        "precision",
        "recall",
        "map50",
        "map50_95",
        "int(place) AS place",
        "highest - map50_95 AS gap_to_best",
        "place <=> 1 AS is_winner",
    )


def experiment_leaders(experiment_runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each experiment's top two runs by mAP50-95, ignoring runs that did not report it."""
    scored = (
        experiment_runs.select("experiment_id", "run")
        .distinct()
        .join(allow_skew_split(metrics.filter("map50_95 IS NOT NULL"), "run"), "run")
    )
    rank = row_number().over(
        Window.partitionBy("experiment_id").orderBy(desc("map50_95"), "run")
    )
    top_runs = (
        scored.withColumn("place", rank)
        .filter("place <= 2")
        .groupBy("experiment_id")
        .agg(
            *exprs(
                "max(if(place = 1, run, NULL)) AS best_run",
                "max(map50_95) AS best_map",
                "max(if(place = 2, run, NULL)) AS runner_up",
                "max(map50_95) - max(if(place = 2, map50_95, NULL)) AS margin",
            )
        )
    )
    return (
        scored.groupBy("experiment_id")
        .agg(expr("count(*) AS n_reported"))
        .join(top_runs, "experiment_id")
    )


def hyperparameter_diff(experiment_runs: DataFrame, arguments: DataFrame) -> DataFrame:
    """Compare hyperparameters across the runs of each experiment. A missing key differs from the value ``null``."""
    first_key_flag = "int(arg_key = min(arg_key) OVER (PARTITION BY run)) AS opens_run"
    settings = (
        experiment_runs.select("experiment_id", "run")
        .distinct()
        .join(allow_skew_split(arguments.selectExpr("*", first_key_flag), "run"), "run")
    )
    key_stats = checkpoint(
        settings.groupBy("experiment_id", "arg_key").agg(
            *exprs(
                "count(*) AS n_present",
                "sum(opens_run) AS n_opened",
                "sort_array(collect_set(arg_value)) AS arg_values",
            )
        )
    )
    run_counts = key_stats.groupBy("experiment_id").agg(
        F.sum("n_opened").alias("n_runs")
    )
    return key_stats.join(run_counts, "experiment_id").selectExpr(
        "experiment_id",
        "arg_key",
        "n_runs",
        "n_runs - n_present AS n_absent",
        "arg_values",
        "n_runs = n_present AND size(arg_values) = 1 AS is_shared",
    )


def class_deltas(experiment_runs: DataFrame, class_metrics: DataFrame) -> DataFrame:
    """Compute per-class metric changes from baseline to variant. Classes are matched by name, not by position."""
    deduplicated = class_metrics.groupBy("run", "class_name").agg(
        expr("min_by(struct(ap50_95, recall, f1_score), class_id) AS figures")
    )
    class_map = "map_from_entries(collect_list(if(class_name IS NULL, NULL, struct(class_name, figures)))) AS classes"
    pairs = _join_both_arms(
        run_pairs(experiment_runs), deduplicated.groupBy("run").agg(expr(class_map))
    )
    return (
        pairs.selectExpr(
            "*",
            "explode(array_union(map_keys(baseline_classes), map_keys(variant_classes))) AS class_name",
        )
        .selectExpr(
            "*",
            "baseline_classes[class_name] AS was",
            "variant_classes[class_name] AS now",
        )
        .selectExpr(
            *PAIR_KEYS,
            "class_name",
            "was.ap50_95 AS baseline_ap",
            "now.ap50_95 AS variant_ap",
            "now.ap50_95 - was.ap50_95 AS delta_ap",
            "now.recall - was.recall AS delta_recall",
            "now.f1_score - was.f1_score AS delta_f1",
        )
    )


def efficiency_frontier(
    experiment_runs: DataFrame, metrics: DataFrame, model_specs: DataFrame
) -> DataFrame:
    """Aggregate model accuracy across experiments and flag the Pareto frontier of cost and median accuracy."""
    scored = (
        experiment_runs.select("model", "run")
        .distinct()
        .join(metrics.filter("map50_95 IS NOT NULL"), "run")
    )
    agg_exprs = (
        "count(*) AS n_runs",
        "max(map50_95) AS best_map",
        "min(struct(-map50_95, run)).run AS best_run",
    )
    models = model_specs.join(
        aggregate_with_medians(
            scored.select("model", "run", "map50_95"),
            ["model"],
            agg_exprs,
            {"median_map": "map50_95"},
        ),
        "model",
    )
    # Track the running best in one pass by ascending cost: highest accuracy, with ties broken by lowest cost.
    sort_key = "struct(median_map, -gflops AS thrift)"
    running_best = f"max({sort_key}) OVER (PARTITION BY gflops IS NULL ORDER BY gflops)"
    return models.selectExpr(
        *model_specs.columns,
        "n_runs",
        "best_map",
        "median_map",
        "best_run",
        f"if(gflops IS NULL, NULL, {sort_key} = {running_best}) AS on_frontier",
    )
