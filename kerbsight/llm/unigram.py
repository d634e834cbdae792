"""A unigram language model with add-one smoothing, used as a baseline for more complex models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from kerbsight.llm.batches import RaggedArray, hash_words
from kerbsight.llm.events import MAX_BROADCAST_EVENTS, count_events, with_event_totals
from kerbsight.llm.frames import limit_arrow_batch_size
from kerbsight.storage import materialize

_END_TOKEN = 0


def _tokenize(texts: RaggedArray) -> RaggedArray:
    words = hash_words(texts)
    tokens = np.insert(words.values.view(np.int64), words.offsets[1:], _END_TOKEN)
    return RaggedArray(tokens, words.offsets + np.arange(len(words) + 1))


@dataclass(frozen=True)
class UnigramModel:
    """Token ``counts`` keyed by 64-bit hash. Tokens are ASCII-lowercased words plus one end token per text."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int


def train_unigram(docs: DataFrame, text_col: str = "text") -> UnigramModel:
    """Count tokens across all rows, including duplicates. A null or empty text contributes one end token."""
    with limit_arrow_batch_size(docs.sparkSession):
        counts = materialize(count_events(docs, _tokenize, text_col))
    n_tokens, n_distinct = counts.agg(F.sum("count"), count("*")).first()
    return UnigramModel(counts, n_tokens or 0, n_distinct)


def score_unigram(
    docs: DataFrame,
    model: UnigramModel,
    max_broadcast: int = MAX_BROADCAST_EVENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``base_score``, the log10 probability of the tokens, to every row."""
    log_p = log10(
        (coalesce("count", lit(0)) + 1) / (model.n_tokens + model.n_distinct + 1)
    )

    def compute_log_probs(tokens: DataFrame) -> DataFrame:
        joined = tokens.join(model.counts, "event", "left")
        return joined.select(
            "event", log_p.alias("log_p"), col("count").isNotNull().alias("is_seen")
        )

    seen = model.counts.withColumn("log_p", log_p)
    output_cols = ("n_tokens", "n_known", "base_score")
    return with_event_totals(
        docs,
        _tokenize,
        seen,
        compute_log_probs,
        output_cols,
        max_broadcast,
        id_col,
        text_col,
    )
