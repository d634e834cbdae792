"""Approximate average precision (AP) from compact summaries that can be merged across image shards.

A summary bins a shard's boxes by descending score so that, within a bin, neither the cumulative true-positive nor
false-positive count grows by more than a fraction ``1 / resolution``. The top ranks stay exact, and the bin count is
logarithmic in the box count regardless of the score distribution. Summaries of disjoint image sets merge by union.

Only the order within a bin is lost. Ranking its true positives first gives an upper bound on AP, and ranking them
last gives a lower bound. The two curves are at most one recall level apart, so the midpoint has a worst-case error of
``1 / 202 + 1 / (4 * resolution)``. The actual error is usually much smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbsight.functions.columns import exprs
from kerbsight.limits import max_window_rows
from kerbsight.operators.evaluation.curves import RUN_CLASS_KEYS
from kerbsight.operators.evaluation.matching import IOU_PCTS, Matches
from kerbsight.operators.evaluation.precision import (
    average_precision_of,
    totals_by_score,
)
from kerbsight.operators.skew import find_hot_keys
from kerbsight.storage import checkpoint

RESOLUTION = 64
# High enough to keep the error below 0.005 for any precision-recall curve.
FALLBACK_RESOLUTION = 8192

_COUNT_COLUMNS = ("n", *(f"tp_{pct}" for pct in IOU_PCTS))


def score_summaries(matches: Matches, resolution: int = RESOLUTION) -> DataFrame:
    """Aggregate counts into score bins bounded by ``high`` and ``low``, per run and class. Large runs are sharded."""
    source = matches.source
    max_rows = max_window_rows(matches.scenes.sparkSession)
    counts, shard_expr = matches.tallies(), "0L"
    if source.largest_run > max_rows:
        counts = find_hot_keys(source.sizes, ["run"], max_rows, "count").join_to(
            counts, ["run"], "left"
        )
        shard_expr = "pmod(xxhash64(image_id), coalesce(lanes, 1))"
    largest_group = (
        min(source.largest_run, max_rows) if source.crowded is None else None
    )
    keys = [*RUN_CLASS_KEYS, "shard"]
    sums = exprs(*(f"sum({name}) AS {name}" for name in ("n_truth", *_COUNT_COLUMNS)))
    ranked = totals_by_score(
        counts.withColumn("shard", expr(shard_expr)),
        keys,
        _COUNT_COLUMNS,
        {},
        largest_group,
        source.n_rows,
    )

    def build_bin_index(n_expr: str, tp_template: str) -> str:
        """Build a SQL bin index that rises when any threshold's TP or FP count grows by a fraction ``1 / resolution``."""
        count_exprs = ", ".join(
            f"{tp_template.format(pct)}, {n_expr} - {tp_template.format(pct)}"
            for pct in IOU_PCTS
        )
        # Use aggregate() because an explicit sum generates a method too large for the JVM to compile.
        return f"aggregate(array({count_exprs}), 0L, (total, it) -> total + coalesce(floor({resolution} * ln(it)), -1))"

    # Any number of boxes may tie on the score that increases the bin index, so that score gets its own bin.
    current_bin = build_bin_index("all_n", "all_tp_{0}")
    previous_bin = build_bin_index("(all_n - n)", "(all_tp_{0} - tp_{0})")
    binned = ranked.selectExpr(
        "*", f"{current_bin} AS grade", f"grade = {previous_bin} AS follows"
    )
    bins = binned.groupBy(*keys, "grade", "follows").agg(
        *exprs("max(score) AS high", "min(score) AS low"), *sums
    )
    return bins.drop("shard", "grade", "follows")


def estimate_average_precision(summaries: DataFrame) -> DataFrame:
    """Estimate AP50 and AP50-95 from any union of :func:`score_summaries`, both guaranteed within ``max_error``."""
    summaries = checkpoint(summaries)
    tp_values = ", ".join(f"tp_{pct}, tp_{pct}" for pct in IOU_PCTS)
    fp_values = ", ".join(f"0L, n - tp_{pct}" for pct in IOU_PCTS)
    stack_args = ", ".join(
        f"'{bound}', {tp_score}, n_truth, n, {tp_values}, '{bound}', {fp_score}, 0L, 0L, {fp_values}"
        for bound, tp_score, fp_score in (
            ("upper", "high", "low"),
            ("lower", "low", "high"),
        )
    )
    column_names = ", ".join(
        ["bound", "score", "n_truth", "n", *(f"tp_{pct}, n_{pct}" for pct in IOU_PCTS)]
    )
    counts = summaries.selectExpr(
        *RUN_CLASS_KEYS, f"stack(4, {stack_args}) AS ({column_names})"
    )
    sizes = (
        summaries.groupBy(*RUN_CLASS_KEYS)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    max_bins, n_bins = (size or 0 for size in sizes)
    bounds = average_precision_of(
        counts, [*RUN_CLASS_KEYS, "bound"], IOU_PCTS, 2 * max_bins, 4 * n_bins
    )
    return (
        bounds.filter("n_truth > 0")
        .groupBy(*RUN_CLASS_KEYS, "n_truth", "n_predictions")
        .agg(
            *exprs(
                "avg(ap50) AS ap50",
                "avg(ap_mean) AS ap50_95",
                "greatest(max(ap50) - min(ap50), max(ap_mean) - min(ap_mean)) / 2 AS max_error",
            )
        )
    )


def approx_average_precision(matches: Matches) -> DataFrame:
    """Estimate AP within ``0.005 + 2 / n_truth``, using a higher resolution if the default cannot guarantee that."""
    estimates = checkpoint(estimate_average_precision(score_summaries(matches)))
    if not estimates.filter("max_error > 0.005D + 2 / n_truth").isEmpty():
        estimates = estimate_average_precision(
            score_summaries(matches, FALLBACK_RESOLUTION)
        )
    return estimates.drop("max_error")
