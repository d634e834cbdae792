"""Count and score language model events, such as words or bytes in context, identified by 64-bit codes.

The event table grows with the corpus and stays distributed. Only a bounded number of the most frequent events are
broadcast. The rest are looked up with a join, which therefore avoids the training corpus's hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, log2

from kerbsight.llm.batches import RaggedArray, factorize
from kerbsight.llm.frames import left_join_results, row_key, limit_arrow_batch_size
from kerbsight.operators.skew import allow_skew_split
from kerbsight.storage import scratch_tables, materialize

EventExtractor = Callable[[RaggedArray], RaggedArray]

# Each broadcast event takes 16 bytes.
MAX_BROADCAST_EVENTS = 2_000_000

_SLICE_BYTES = 1 << 20
_MAX_BUFFERED_COUNTS = 1 << 20


def count_events(
    docs: DataFrame, extract_events: EventExtractor, text_col: str
) -> DataFrame:
    """Return each ``event`` and its ``count`` across all texts. Tasks pre-aggregate counts before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables)
        unique_events, codes = factorize(table["event"].to_numpy())
        counts = np.bincount(codes, table["count"].to_numpy()).astype(np.int64)
        return pa.table({"event": unique_events, "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for _, texts in RaggedArray.of_bytes(batch["text"]).slices(_SLICE_BYTES):
                buffer.append(
                    pa.table(
                        pa.array(extract_events(texts).values).value_counts().flatten(),
                        ["event", "count"],
                    )
                )
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    buffer = [merge_counts(buffer)]
                    if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                        yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = docs.select(col(text_col).cast("binary").alias("text")).mapInArrow(
        count_partition, "event BIGINT, count BIGINT"
    )
    # The counts are already pre-aggregated, so a second partial aggregate before the shuffle would only add overhead.
    return (
        partial_counts.repartition("event")
        .groupBy("event")
        .agg(F.sum("count").alias("count"))
    )


def _collect_top_events(
    seen_events: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``limit`` top events and their ``log_p``, sorted by event. A count histogram sets the cutoff.

    The result is broadcast to every worker, so an event with fewer occurrences than workers is cheaper to join.
    """
    seen_events = seen_events.filter(
        col("count") > seen_events.sparkSession.sparkContext.defaultParallelism
    )
    bucket_expr = floor(4 * log2("count"))
    min_bucket = float("inf")
    n_events = 0
    for bucket, bucket_size in sorted(
        seen_events.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        n_events += bucket_size
        if n_events <= limit:
            min_bucket = bucket
    top_events = (
        seen_events.filter(bucket_expr >= min_bucket)
        .select("event", "log_p")
        .toArrow()
        .sort_by("event")
    )
    return top_events["event"].to_numpy(), top_events["log_p"].to_numpy()


def with_event_totals(
    docs: DataFrame,
    extract_events: EventExtractor,
    seen_events: DataFrame,
    score_events: Callable[[DataFrame], DataFrame],
    output_cols: tuple[str, str, str],
    max_broadcast: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Add each text's event count, count of events seen in training and total ``log_p`` as ``output_cols``.

    ``seen_events`` must have ``event``, ``count`` and ``log_p`` columns. ``score_events`` adds ``log_p`` and
    ``is_seen`` to any DataFrame of distinct events.
    """
    spark = docs.sparkSession
    top_events_broadcast = spark.sparkContext.broadcast(
        _collect_top_events(seen_events, max_broadcast)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_events, log_p = top_events_broadcast.value
        for batch in batches:
            for row_slice, texts in RaggedArray.of_bytes(batch["text"]).slices(
                _SLICE_BYTES
            ):
                events = extract_events(texts)
                unique_events, codes = factorize(events.values)
                indices = np.searchsorted(top_events, unique_events)
                is_frequent = indices < len(top_events)
                is_frequent[is_frequent] = (
                    top_events[indices[is_frequent]] == unique_events[is_frequent]
                )
                scores = np.zeros(len(unique_events))
                scores[is_frequent] = log_p[indices[is_frequent]]
                rare_events = events.keep((~is_frequent).take(codes))
                yield pa.record_batch(
                    {
                        "key": batch["key"][row_slice],
                        "n": events.lengths,
                        "n_seen": events.lengths - rare_events.lengths,
                        "log_p": events.with_values(scores.take(codes)).sums(float),
                        "rare": pa.ListArray.from_arrays(
                            rare_events.offsets.astype(np.int32), rare_events.values
                        ),
                    }
                )

    key = row_key(id_col, text_col)
    texts = docs.select(key.alias("key"), col(text_col).cast("binary").alias("text"))
    score_schema = "n BIGINT, n_seen BIGINT, log_p DOUBLE, rare ARRAY<BIGINT>"
    with limit_arrow_batch_size(spark), scratch_tables(spark, "scores") as store:
        partial_scores = texts.mapInArrow(
            score_partition,
            f"key {texts.schema['key'].dataType.simpleString()}, {score_schema}",
        )
        partial_scores = store(partial_scores.dropDuplicates(["key"]))
        rare_events = partial_scores.select("key", explode("rare").alias("event"))
        rare_scores = rare_events.join(
            allow_skew_split(
                score_events(rare_events.select("event").distinct()), "event"
            ),
            "event",
        )
        all_scores = partial_scores.drop("rare").union(
            rare_scores.select("key", lit(0), col("is_seen").cast("long"), "log_p")
        )
        # Decimal sums do not depend on aggregation order, so identical texts get identical scores.
        total_log_p = F.sum(col("log_p").cast("decimal(28, 14)")).cast("double")
        totals = materialize(
            all_scores.groupBy("key")
            .agg(F.sum("n"), F.sum("n_seen"), total_log_p)
            .toDF("key", *output_cols)
        )
    top_events_broadcast.unpersist()
    return left_join_results(docs, key, totals)
