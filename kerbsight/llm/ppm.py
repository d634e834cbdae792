"""Score texts with byte-level prediction by partial matching (PPM), using escape method C (Moffat, 1990) and exclusion.

A context observed ``n`` times with ``q`` distinct next symbols assigns probability ``c / (n + q)`` to a symbol seen
``c`` times, and escapes to the next lower order with probability ``q / (n + q)``. After an escape, the symbols seen in
the higher-order context are excluded. Below order 0, the remaining symbols are uniformly distributed.

The model is frozen after training, so scores do not depend on document order. The exclusion correction is therefore
constant for each context and is folded into its escape log probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    log10,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from kerbsight.llm.batches import RaggedArray, ascii_lowercase
from kerbsight.llm.events import MAX_BROADCAST_EVENTS, count_events, with_event_totals
from kerbsight.llm.frames import limit_arrow_batch_size
from kerbsight.storage import scratch_tables, materialize

MAX_ORDER = 6

# The alphabet is the 256 byte values plus a boundary symbol that terminates a text and pads its initial context. An
# event packs a context and its next symbol into one integer, with the most recent symbol in the lowest bits.
_BOUNDARY, _N_SYMBOLS, _BITS = 256, 257, 9
# The few contexts of order 0 and 1 are hot join keys that any lookup may hit, so salt them into this many buckets.
_SHORT_CONTEXT_LANES = 64


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model. ``trie`` has one row per context: ``order``, ``context``, next-symbol ``counts``,
    ``mass`` (``n + q``) and ``log_escape``. It is a plain DataFrame that can be saved and reused on other documents.
    """

    trie: DataFrame
    order: int
    lower_case: bool


def _extract_events(texts: RaggedArray, order: int, lower_case: bool) -> RaggedArray:
    content = ascii_lowercase(texts.values) if lower_case else texts.values
    symbols = np.insert(content.astype(np.int16), texts.offsets[1:], _BOUNDARY)
    result = RaggedArray(
        np.zeros(len(symbols), np.int64), texts.offsets + np.arange(len(texts) + 1)
    )
    events = result.values
    starts = result.offsets[:-1]
    for lag in range(order, -1, -1):
        lagged = np.roll(symbols, lag)
        for pos in range(lag):
            lagged[starts[result.lengths > pos] + pos] = _BOUNDARY
        events <<= _BITS
        events |= lagged
    return result


def _last_symbols(packed: Column, n_symbols: Column) -> Column:
    return packed.bitwiseAND(
        call_function("shiftleft", lit(1).cast("long"), _BITS * n_symbols) - 1
    )


def _explode_orders(events: DataFrame, order: int) -> DataFrame:
    return events.withColumn("order", explode(lit(list(range(order + 1))))).withColumns(
        {
            "context": _last_symbols(shiftright("event", _BITS), col("order")),
            "symbol": _last_symbols(col("event"), lit(1)).cast("short"),
        }
    )


def _sum_counts(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def train_ppm(
    docs: DataFrame, order: int = 4, lower_case: bool = False, text_col: str = "text"
) -> PpmModel:
    """Build a trie of all contexts of up to ``order`` bytes from every row, without sampling or pruning.

    A null or empty text contributes one boundary symbol. Duplicate rows are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")
    event_counts = count_events(
        docs, partial(_extract_events, order=order, lower_case=lower_case), text_col
    )
    edges = (
        _explode_orders(event_counts, order)
        .groupBy("order", "context", "symbol")
        .agg(F.sum("count").alias("count"))
    )
    with limit_arrow_batch_size(docs.sparkSession), scratch_tables(
        docs.sparkSession, "trie"
    ) as store:
        nodes = store(
            edges.groupBy("order", "context").agg(
                map_from_entries(collect_list(struct("symbol", "count"))).alias(
                    "counts"
                ),
                (F.sum("count") + F.count("*")).alias("mass"),
            )
        )
        backoff = nodes.selectExpr(
            "order + 1 AS order",
            "context AS suffix",
            "counts AS below",
            "mass AS mass_below",
        )
        suffix = _last_symbols(col("context"), greatest(col("order") - 1, lit(0)))
        joined = nodes.withColumn("suffix", suffix).join(
            backoff, ["order", "suffix"], "left"
        )
        excluded_counts = transform(
            map_keys("counts"), lambda symbol: coalesce(col("below")[symbol], lit(1))
        )
        backoff_mass = coalesce("mass_below", lit(_N_SYMBOLS))
        exclusion_factor = backoff_mass / greatest(
            backoff_mass - _sum_counts(excluded_counts), lit(1)
        )
        log_escape = log10(size("counts") / col("mass") * exclusion_factor)
        trie = materialize(
            joined.select(
                "order", "context", "counts", "mass", log_escape.alias("log_escape")
            )
        )
    return PpmModel(trie, order, lower_case)


def _compute_log_probs(events: DataFrame, model: PpmModel) -> DataFrame:
    """Sum each event's log probability in the longest context containing its symbol and the escapes leading there."""
    n_salts = when(col("order") < 2, _SHORT_CONTEXT_LANES).otherwise(1)
    trie = model.trie.withColumn("lane", explode(sequence(lit(0), n_salts - 1)))
    lookups = _explode_orders(events, model.order).withColumn(
        "lane", pmod(F.hash("event"), n_salts)
    )
    lookups = lookups.join(trie, ["order", "context", "lane"], "left").withColumn(
        "log_p", log10(try_element_at("counts", col("symbol")) / col("mass"))
    )
    longest_first = [
        F.max(when(col("order") == order, col("log_p")))
        for order in range(model.order, -1, -1)
    ]
    escapes = F.sum(when(col("log_p").isNull(), col("log_escape")))
    log_p = coalesce(*longest_first, lit(-math.log10(_N_SYMBOLS))) + coalesce(
        escapes, lit(0.0)
    )
    return lookups.groupBy("event").agg(
        log_p.alias("log_p"), longest_first[0].isNotNull().alias("is_seen")
    )


def score_ppm(
    docs: DataFrame,
    model: PpmModel,
    max_broadcast: int = MAX_BROADCAST_EVENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (log10 probability of the text and its end symbol) and ``bits_per_symbol`` (mean code length).

    ``n_symbols`` counts the bytes plus the end symbol, and ``n_predicted`` counts those that needed no escape. A null
    or empty text is scored as a single end symbol, and a model trained on no documents is uniform. All input rows are
    preserved, even with null or duplicate ids. ``max_broadcast`` limits memory use and does not affect the result.
    """
    seen = model.trie.filter(col("order") == model.order).select(
        "context", "mass", explode("counts")
    )
    seen = seen.selectExpr(
        f"shiftleft(context, {_BITS}) + key AS event",
        "value AS count",
        "log10(value / mass) AS log_p",
    )
    extract_events = partial(
        _extract_events, order=model.order, lower_case=model.lower_case
    )
    output_cols = ("n_symbols", "n_predicted", "score")
    scored = with_event_totals(
        docs,
        extract_events,
        seen,
        partial(_compute_log_probs, model=model),
        output_cols,
        max_broadcast,
        id_col,
        text_col,
    )
    return scored.withColumn(
        "bits_per_symbol", -col("score") * math.log2(10) / col("n_symbols")
    )
