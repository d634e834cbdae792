"""Running totals, ranks and exact medians over groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, spark_partition_id, struct, when

from kerbsight.functions.columns import exprs
from kerbsight.limits import max_window_rows, rows_per_task
from kerbsight.operators.skew import find_hot_keys, allow_skew_split
from kerbsight.storage import checkpoint

# Combine a slice's local running value with the aggregate of all preceding slices (null for the first slice).
_CARRY_TEMPLATES = {
    "sum": "{0} + coalesce({0}_before, 0)",
    "max": "greatest({0}, {0}_before)",
}


def _fits_one_task(df: DataFrame, n_rows: int | None) -> bool:
    return n_rows is not None and n_rows <= max_window_rows(df.sparkSession)


def _n_tasks(df: DataFrame, n_rows: int | None) -> int | None:
    """Return the task count for ``n_rows`` rows, or ``None`` if one task is enough or the row count is unknown.

    AQE sizes partitions by compressed bytes, which greatly underestimates the memory used by rows of small counts.
    """
    spark = df.sparkSession
    required_tasks = math.ceil((n_rows or 0) / rows_per_task(spark))
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else None
    )


def _repartition_if_large(
    df: DataFrame, keys: Sequence[str], n_rows: int | None
) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count if ``n_rows`` requires more than one task."""
    n_tasks = _n_tasks(df, n_rows)
    return df.repartition(n_tasks, *keys) if n_tasks else df


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` for work that is expensive relative to the input's size in bytes.

    Small inputs get one partition per core, because AQE would leave most cores idle. Large inputs are sized by
    ``n_rows``, with at least ``spark.sql.shuffle.partitions`` partitions so that a later join does not reshuffle them.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if _fits_one_task(df, n_rows // cores):
        return df.repartition(cores, *keys)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(_n_tasks(df, n_rows) or 1, shuffle_partitions), *keys)


def repartition_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    largest_group: int | None,
    n_rows: int | None = None,
) -> DataFrame:
    """Repartition by ``keys`` if every group fits in one task, so that later per-group steps share a single shuffle.

    Here and below, ``n_rows`` is the approximate total row count. When given, the task count scales with the input.
    """
    if not _fits_one_task(df, largest_group):
        return df
    return (
        _repartition_if_large(df, keys, n_rows)
        if _n_tasks(df, n_rows)
        else df.repartition(*keys)
    )


def sum_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    subgroup_keys: Sequence[str],
    columns: Sequence[str],
    largest_group: int | None,
    n_rows: int | None,
) -> DataFrame:
    """Sum ``columns`` by ``keys`` and ``subgroup_keys``, as a pre-aggregation for :func:`running_totals`."""
    if _fits_one_task(df, largest_group):
        df = repartition_small_groups(df, keys, largest_group, n_rows)
    else:
        df = _repartition_if_large(df, [*keys, *subgroup_keys], n_rows)
    return df.groupBy(*keys, *subgroup_keys).agg(
        *exprs(*(f"sum({name}) AS {name}" for name in columns))
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, str],
    overall: Mapping[str, str] | None = None,
    largest_group: int | None = None,
    function: Literal["sum", "max"] = "sum",
    n_rows: int | None = None,
) -> DataFrame:
    """Add per-group cumulative totals including the current row (``running``) and whole-group totals (``overall``).

    Both map a new column name to a non-null SQL expression. Keys must not be null, and ``order`` must have no ties.

    ``largest_group`` is an upper bound on group size. If it fits in one task, a plain window is used. Otherwise the
    groups are counted, and only the hot keys are range-partitioned into evenly sized slices. Without a bound, all
    groups are range-partitioned. Each slice is aggregated independently, then offset by the preceding slices' total.
    """
    overall = overall or {}

    def aggregate_over(
        window: WindowSpec, expressions: Mapping[str, str]
    ) -> dict[str, Column]:
        return {
            name: F.expr(f"{function}({expr})").over(window)
            for name, expr in expressions.items()
        }

    def build_window(frame_end: int, *partition_keys: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def add_window_totals(groups_df: DataFrame) -> DataFrame:
        running_window = build_window(0, *keys)
        full_window = build_window(Window.unboundedFollowing, *keys)
        return groups_df.withColumns(
            aggregate_over(running_window, running)
            | aggregate_over(full_window, overall)
        )

    def add_range_partitioned_totals(groups_df: DataFrame) -> DataFrame:
        # Range boundaries are sampled. Checkpoint to keep them consistent across both consumers and task retries.
        range_args = (
            [n_tasks, *keys, *order]
            if (n_tasks := _n_tasks(groups_df, n_rows))
            else [*keys, *order]
        )
        sliced_df = checkpoint(
            groups_df.repartitionByRange(*range_args).withColumn(
                "slice", spark_partition_id()
            )
        )
        subtotals = sliced_df.groupBy(*keys, "slice").agg(
            *(
                F.expr(f"{function}({expr}) AS {name}")
                for name, expr in {**running, **overall}.items()
            )
        )
        group_window = Window.partitionBy(*keys)
        preceding_window = group_window.orderBy("slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_cols = aggregate_over(
            preceding_window, {f"{name}_before": name for name in running}
        )
        offsets = subtotals.withColumns(
            offset_cols | aggregate_over(group_window, {c: c for c in overall})
        ).select(*keys, "slice", *offset_cols, *overall)
        return (
            _repartition_if_large(sliced_df, [*keys, "slice"], n_rows)
            .withColumns(aggregate_over(build_window(0, *keys, "slice"), running))
            .join(offsets, [*keys, "slice"])
            .withColumns(
                {
                    name: F.expr(_CARRY_TEMPLATES[function].format(name))
                    for name in running
                }
            )
            .select(*df.columns, *running, *overall)
        )

    if largest_group is None:
        return add_range_partitioned_totals(df)
    if _fits_one_task(df, largest_group):
        return add_window_totals(df)
    checkpointed_df = checkpoint(df)
    hot = find_hot_keys(checkpointed_df, keys, max_window_rows(df.sparkSession))
    if not hot.size:
        return add_window_totals(_repartition_if_large(checkpointed_df, keys, n_rows))
    cold_df = _repartition_if_large(
        hot.join_to(checkpointed_df, keys, "left_anti"), keys, n_rows
    )
    return add_range_partitioned_totals(
        hot.join_to(checkpointed_df, keys, "left_semi")
    ).unionByName(add_window_totals(cold_df))


def rank_with_ties(
    df: DataFrame, keys: Sequence[str], column: str, largest_group: int | None = None
) -> DataFrame:
    """Add each row's rank by descending ``column`` as ``place``, and its group's maximum as ``highest``.

    Ties share a rank (1, 1, 3). Null values get a null rank and do not affect other rows.
    """
    if _fits_one_task(df, largest_group):
        rank_window = Window.partitionBy(*keys).orderBy(desc(column))
        rank = when(isnotnull(column), F.rank().over(rank_window))
        return df.withColumns(
            {"place": rank, "highest": F.max(column).over(rank_window)}
        )
    df = checkpoint(df)
    counts = df.filter(f"{column} IS NOT NULL").groupBy(*keys, column).count()
    cum_counts = running_totals(counts, keys, [desc(column)], {"up_to": "count"})
    return df.join(
        cum_counts.selectExpr(*keys, column, "up_to - count + 1 AS place"),
        [*keys, column],
        "left",
    ).join(
        allow_skew_split(
            df.groupBy(*keys).agg(F.max(column).alias("highest")), keys[0]
        ),
        list(keys),
    )


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``keys`` and the exact ``median`` of non-null values, averaging the middle two for an even count."""
    counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*keys, column)
        .agg(F.expr("count(*) AS copies"))
    )
    cum_counts = running_totals(
        counts, keys, [column], {"up_to": "copies"}, {"size": "copies"}
    )
    middle_values = cum_counts.filter(
        "2 * up_to >= size AND 2 * (up_to - copies) <= size"
    )
    return middle_values.groupBy(*keys).agg(
        F.expr(f"min({column}) / 2 + max({column}) / 2 AS median")
    )


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[str],
    medians: Mapping[str, str],
) -> DataFrame:
    """Compute SQL aggregates followed by exact medians for each group. Keys may be null.

    ``medians`` maps output names to input columns. Spark's built-in ``median`` holds a group's values in one task's
    memory, so it is only used when a row count shows that the input fits.
    """
    df = checkpoint(df)
    if _fits_one_task(df, df.count()):
        return df.groupBy(*keys).agg(
            *exprs(
                *agg_exprs,
                *(f"median({column}) AS {name}" for name, column in medians.items()),
            )
        )
    df = df.withColumn("key", struct(*keys))
    long_df = df.unpivot(
        "key",
        [col(column).alias(name) for name, column in medians.items()],
        "figure",
        "value",
    )
    medians_df = (
        exact_medians(long_df, ["key", "figure"], "value")
        .groupBy("key")
        .pivot("figure", list(medians))
        .max("median")
    )
    return (
        df.groupBy("key")
        .agg(*exprs(*agg_exprs))
        .join(medians_df, "key", "left")
        .selectExpr("key.*", "* EXCEPT (key)")
    )
