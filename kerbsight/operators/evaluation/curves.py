"""Precision, recall and F1 by score threshold. Tied scores form one point, so results do not depend on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr

from kerbsight.functions.columns import exprs, named_exprs
from kerbsight.operators.evaluation.matching import Matches
from kerbsight.operators.ordering import repartition_small_groups, running_totals

RUN_CLASS_KEYS = ("run", "class_id")

# Metric values within this tolerance are treated as tied when selecting the best setting.
TIE_TOLERANCE = "1e-12D"


def _curve_points(matches: Matches) -> DataFrame:
    """Compute cumulative ``tp`` and ``fp`` by descending score for each run and class with ground truth.

    Each curve starts with a point that has no predictions.
    """
    tp_col = f"tp_{matches.iou_pcts[0]}"
    count_exprs = exprs(
        "sum(n_truth) AS objects",
        f"sum({tp_col}) AS hits",
        f"sum(n - {tp_col}) AS misses",
    )
    points = (
        repartition_small_groups(matches.tallies(), RUN_CLASS_KEYS, matches.largest_run)
        .groupBy(*RUN_CLASS_KEYS, "score")
        .agg(*count_exprs)
    )
    running_cols = {"n_truth": "objects", "tp": "hits", "fp": "misses"}
    totals = running_totals(
        points,
        RUN_CLASS_KEYS,
        [desc("score")],
        running_cols,
        largest_group=matches.largest_run,
    )
    return totals.filter("n_truth > 0").selectExpr(
        *RUN_CLASS_KEYS,
        "score",
        *running_cols,
        "try_divide(tp, tp + fp) AS precision",
        "tp / n_truth AS recall",
    )


def pr_curve(matches: Matches) -> DataFrame:
    """Compute the precision-recall curve for each run and class.

    ``best_precision`` is the interpolated precision: the maximum at this or any lower score.
    """
    points = _curve_points(matches).filter("tp + fp > 0")
    return running_totals(
        points,
        RUN_CLASS_KEYS,
        ["score"],
        {"best_precision": "precision"},
        largest_group=matches.largest_run,
        function="max",
    )


def operating_points(
    matches: Matches, target_pcts: Sequence[int] = (80, 90, 95)
) -> DataFrame:
    """Find the score threshold that maximises recall per run, class and target precision. Ties go to the highest."""
    target_structs = ", ".join(
        f"named_struct('target_pct', {pct}, 'best',"
        f" max(if(tp > 0 AND 100 * tp >= {pct} * (tp + fp), struct(tp, score, precision, recall), NULL)))"
        for pct in target_pcts
    )
    best_points = (
        _curve_points(matches)
        .groupBy(*RUN_CLASS_KEYS)
        .agg(expr(f"array({target_structs}) AS choices"))
    )
    return best_points.selectExpr(*RUN_CLASS_KEYS, "inline(choices)").selectExpr(
        *RUN_CLASS_KEYS,
        "target_pct",
        "best.score AS min_score",
        "best.precision",
        "coalesce(best.recall, 0D) AS recall",
    )


def confidence_curves(matches: Matches) -> DataFrame:
    """Compute counts, precision, recall and F1 at thresholds 0, 0.01, ..., 1 for each run and class with ground truth.

    Scores are first aggregated into bins of 0.01, so later steps process 101 rows per class regardless of run size.
    """
    tp_col = f"tp_{matches.iou_pcts[0]}"
    # In floating point 0.29 * 100 is just below 29, so round and compare with the score instead of using floor.
    bin_expr = "if(n = 0, -1, int(rint(100 * score)) - int(score < rint(100 * score) / 100)) AS score_pct"
    bin_counts = (
        matches.tallies()
        .groupBy(*RUN_CLASS_KEYS, expr(bin_expr))
        .agg(
            *exprs(
                "sum(n_truth) AS n_truth",
                f"struct(sum({tp_col}) AS tp, sum(n - {tp_col}) AS fp) AS step",
            )
        )
    )
    per_class = (
        bin_counts.repartition("run")
        .groupBy(*RUN_CLASS_KEYS)
        .agg(
            *exprs(
                "sum(n_truth) AS n_truth",
                "map_from_entries(collect_list(struct(score_pct, step))) AS steps",
            )
        )
    )
    window = Window.partitionBy(*RUN_CLASS_KEYS).orderBy(desc("score_pct"))
    grid = (
        per_class.filter("n_truth > 0")
        .selectExpr("*", "explode(sequence(0, 100)) AS score_pct")
        .withColumns(
            {
                name: expr(f"sum(coalesce(steps[score_pct].{name}, 0))").over(window)
                for name in ("tp", "fp")
            }
        )
    )
    metrics = grid.selectExpr(
        *RUN_CLASS_KEYS,
        "score_pct",
        "tp",
        "fp",
        "n_truth - tp AS fn",
        "coalesce(try_divide(tp, tp + fp), 0D) AS precision",
        "tp / n_truth AS recall",
    )
    return metrics.withColumns(
        named_exprs(
            f1_score="coalesce(try_divide(2 * precision * recall, precision + recall), 0D)"
        )
    )


def precision_recall_f1(matches: Matches, score_pct: int | None = None) -> DataFrame:
    """Return per-class metrics at ``score_pct``, defaulting to each run's lowest threshold that maximises macro F1."""
    curves = confidence_curves(matches).selectExpr(
        "*", "avg(f1_score) OVER (PARTITION BY run, score_pct) AS macro_f1"
    )
    if score_pct is not None:
        return curves.filter(f"score_pct = {int(score_pct)}")
    return mark_best(curves, "macro_f1", "score_pct").filter("is_best").drop("is_best")


def mark_best(df: DataFrame, metric_col: str, setting_col: str) -> DataFrame:
    """Add ``is_best`` to flag each run's rows with the lowest ``setting_col`` value that maximises ``metric_col``."""
    return (
        df.selectExpr(
            "*",
            f"{metric_col} >= max({metric_col}) OVER (PARTITION BY run) - {TIE_TOLERANCE} AS ties_best",
        )
        .selectExpr(
            "*",
            f"{setting_col} = min(if(ties_best, {setting_col}, NULL)) OVER (PARTITION BY run) AS is_best",
        )
        .drop("ties_best")
    )
