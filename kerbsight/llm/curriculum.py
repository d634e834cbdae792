"""Mix data sources with weights that vary over training, using only Spark SQL.

A source's *schedule* is its weight at evenly spaced knots from the start to the end of training, linearly interpolated.
Its integral determines the source's share of the words. Scaled to that share, its integral up to a given time is the
source's cumulative demand. Each source's documents follow a seeded order, once per epoch, and each is scheduled when
demand reaches its midpoint. Its position is the cumulative demand of all sources at that time, in words.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from kerbsight.llm.frames import left_join_results, let, row_key, unique_column_name
from kerbsight.operators.ordering import running_totals
from kerbsight.operators.skew import CountedTable
from kerbsight.storage import scratch_tables, materialize

# Maps a source's name and zero-based rank (code point order, nulls last) to its weights at two or more knots.
Schedule = Callable[[Column, Column], Sequence[Column]]

_WORD = r"[^\x20\x09-\x0D]+"


def named_schedule(weights: Mapping[str | None, Sequence[float]]) -> Schedule:
    """Build a schedule from equal-length weight sequences keyed by source name. Unlisted sources get zero weight."""
    weights_by_knot = list(zip(*weights.values(), strict=True))
    if len(weights_by_knot) < 2 or min(map(min, weights_by_knot)) < 0:
        raise ValueError("A schedule needs two or more weights, none of them negative.")

    def get_weight(source: Column, knot_weights: Sequence[float]) -> Column:
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in zip(weights, knot_weights)
        )
        return coalesce(*cases, lit(0.0))

    return lambda source, rank: [
        get_weight(source, knot_weights) for knot_weights in weights_by_knot
    ]


def annealed_schedule(mean_weights: Sequence[float]) -> Schedule:
    """Assign mean weights round-robin. Weights start equal, diverge over the first half of training, then plateau."""
    initial_weight = float(min(mean_weights))
    plateaus = [(4 * mean - initial_weight) / 3 for mean in mean_weights]

    def schedule(source: Column, rank: Column) -> list[Column]:
        plateau = get(lit(plateaus), (rank % len(plateaus)).cast("int"))
        return [lit(initial_weight), plateau, plateau]

    return schedule


def _cumulative_integrals(rates: Sequence[Column]) -> list[Column]:
    """Integrate a piecewise linear rate from the start up to each knot."""
    areas = ((left + right) / (2 * (len(rates) - 1)) for left, right in pairwise(rates))
    return list(accumulate(areas, initial=lit(0.0)))


def _invert_cumulative_demand(
    word_offset: Column, rates: Column, demand: Column, n_segments: int
) -> Column:
    """Invert the piecewise quadratic cumulative demand, returning a time in units of segments."""

    def solve(segment: Column) -> Column:
        start_rate = get(rates, segment)
        slope = get(rates, segment + 1) - get(rates, segment)
        area = (word_offset - get(demand, segment)) * n_segments
        return segment + 2 * area / (
            start_rate
            + sqrt(greatest(start_rate * start_rate + 2 * slope * area, lit(0.0)))
        )

    return let(
        size(F.filter(demand, lambda knot_demand: knot_demand < word_offset)) - 1, solve
    )


def _cumulative_demand_at(time: Column, rates: Sequence[float]) -> Column:
    n_segments = len(rates) - 1
    segment = least(time.cast("int"), lit(n_segments - 1))
    start_rate = get(lit(rates), segment)
    end_rate = get(lit(rates), segment + 1)
    fraction = time - segment
    start_demand = get(
        array(*_cumulative_integrals([lit(rate) for rate in rates])), segment
    )
    return (
        start_demand
        + (start_rate + (end_rate - start_rate) * fraction / 2) * fraction / n_segments
    )


def _compute_source_demand(
    sizes: DataFrame, schedule: Schedule, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count and the ``rates`` that integrate to it."""
    source_sizes = CountedTable.of(
        sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    sources = source_sizes.rows.withColumn("corpus", lit(0))
    sources = running_totals(
        sources,
        ["corpus"],
        [asc_nulls_last("source.name")],
        {"rank": "1"},
        None,
        source_sizes.size,
    )
    weights = schedule(col("source.name"), col("rank") - 1)
    sources = sources.withColumns(
        {
            "weight": _cumulative_integrals(weights)[-1],
            "cap": col("source_size") * max_epochs,
        }
    )

    # Water-filling: sources reach their caps in this order. Capping a prefix determines the words per unit of weight
    # for the remaining sources, and the correct prefix maximizes that level.
    cumulative = running_totals(
        sources.filter("weight > 0"),
        ["corpus"],
        [col("cap") / col("weight"), "rank"],
        {"caps_so_far": "cap", "weight_so_far": "weight"},
        {"all_weight": "weight"},
        source_sizes.size,
    )
    budget = budget_share * (
        source_sizes.rows.agg(F.sum("source_size")).first()[0] or 0
    )
    uncapped_weight = greatest(expr("all_weight - weight_so_far"), lit(0.0)) + col(
        "weight"
    )
    words_per_weight = (
        cumulative.agg(
            F.max((budget - expr("caps_so_far - cap")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )

    sources = sources.withColumn(
        "target", least(col("cap").cast("double"), words_per_weight * col("weight"))
    )
    scale = coalesce(try_divide("target", "weight"), lit(0.0))
    rates = [weight * scale for weight in weights]
    return sources.select(
        "source",
        "source_size",
        "target",
        array(*rates).alias("rates"),
        array(*_cumulative_integrals(rates)).alias("demand"),
    )


def with_training_positions(
    docs: DataFrame,
    schedule: Schedule,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target`` and ``positions``, with one entry per use.

    The budget, ``budget_share`` times the total word count, is allocated by mean weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight. Documents are never split, so a
    source misses its target by at most half a document. The result depends on the rows and seed, not on partitioning.

    Null or empty text has size 0 and no positions. Null is treated as a regular source, and null ids are supported.
    Duplicate rows are all counted and are sampled together, at the same positions.
    """
    source = struct(col(source_col).alias("name"))
    key = struct(row_key(id_col, text_col).alias("row"), source.alias("source"))
    word_count = coalesce(regexp_count(text_col, lit(_WORD)), lit(0)).cast("long")
    n_segments = len(schedule(lit(""), lit(0))) - 1
    with scratch_tables(docs.sparkSession, "curriculum") as store:
        sizes = docs.select(key.alias("key"), word_count.alias("size")).groupBy("key")
        sizes = sizes.agg(F.max("size").alias("size"), F.sum("size").alias("words"))
        sizes = store(
            sizes.withColumns(
                {"source": col("key.source"), "draw": xxhash64(lit(seed), "key")}
            )
        )
        sources = CountedTable.of(
            _compute_source_demand(sizes, schedule, budget_share, max_epochs)
        )
        # Sum as decimals so the result does not depend on aggregation order.
        rate_sums = (
            F.sum(col("rates")[knot].cast("decimal(38, 9)"))
            for knot in range(n_segments + 1)
        )
        total_rates = [
            float(rate or 0) for rate in sources.rows.agg(*rate_sums).first()
        ]

        def compute_position(word_offset: Column) -> Column:
            time = _invert_cumulative_demand(
                word_offset, col("rates"), col("demand"), n_segments
            )
            return let(time, lambda t: _cumulative_demand_at(t, total_rates))

        doc_offsets = running_totals(
            sizes, ["source"], ["draw", "key"], {"queue_end": "words"}
        )
        midpoints = array(
            *(
                expr(f"{epoch} * source_size + queue_end - words / 2")
                for epoch in range(max_epochs)
            )
        )
        sampled_midpoints = F.filter(
            midpoints,
            lambda midpoint: (col("size") > 0) & (midpoint < col("demand")[n_segments]),
        )
        scheduled_docs = sources.join_to(doc_offsets, ["source"]).withColumn(
            "positions", transform(sampled_midpoints, compute_position)
        )
        scheduled_docs = materialize(
            scheduled_docs.select("key", "size", "source_size", "target", "positions")
        )
    return left_join_results(docs, key, scheduled_docs)


def explode_in_training_order(
    scheduled_docs: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Explode ``positions`` into one row per document use, globally sorted by ``position`` and then by id."""
    temp_col = unique_column_name(scheduled_docs)
    exploded = scheduled_docs.withColumn(temp_col, explode("positions")).drop(
        "positions", "position"
    )
    return exploded.withColumnRenamed(temp_col, "position").orderBy("position", id_col)
