"""Language identification: a recurrent network predicts per-byte probabilities, which are averaged per document.

Texts are split into consecutive windows, so a long text is processed as a vectorized batch instead of a long loop.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    struct,
    substring,
    when,
)

from kerbsight.llm.batches import RaggedArray, ascii_lowercase, concat_ranges
from kerbsight.llm.descent import adam
from kerbsight.llm.frames import uniform, with_struct_fields
from kerbsight.llm.gru import PADDING, ByteGru

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LETTER = r"\p{L}"
_WINDOW_BYTES, _WINDOWS_AT_ONCE = 128, 1024
_EXCERPT_CHARS = 400
_TRAINING_BYTES = 40
_WINDOWS_PER_STEP = 96


def _windows(
    text_bytes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    positions = starts + np.arange(width)[:, None]
    symbols = ascii_lowercase(text_bytes.take(positions, mode="clip")).astype(np.intp)
    symbols[positions >= ends] = PADDING
    return symbols


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteGru

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. An empty text gives zeros."""
        n_windows = -(-texts.lengths // _WINDOW_BYTES)
        rows = np.repeat(np.arange(len(texts)), n_windows)
        starts = texts.offsets[rows] + _WINDOW_BYTES * concat_ranges(0, n_windows)
        ends = texts.offsets[rows + 1]
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(rows), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            symbols = _windows(texts.values, starts[batch], ends[batch], _WINDOW_BYTES)
            np.add.at(totals, rows[batch], self.network.probabilities(symbols).sum(0).T)
        return np.minimum(totals / np.maximum(texts.lengths, 1)[:, None], 1)


def _sample_excerpts(labelled: DataFrame, max_per_language: int) -> pa.Table:
    """Sample one excerpt each from up to ``max_per_language`` distinct texts per language, in deterministic order."""
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    fractions = create_map(
        *(
            lit(item)
            for lang, count in counts
            for item in (lang, 2 * max_per_language / count)
        )
    )
    start = (
        pmod(F.hash("text"), greatest(length("text") - _EXCERPT_CHARS + 1, lit(1))) + 1
    )
    candidates = (
        labelled.withColumn("draw", uniform("text"))
        .filter(
            (col("draw") < fractions.cast("map<string, double>")[col("lang")])
            & col("text").rlike(_LETTER)
        )
        .select(
            "lang",
            "draw",
            substring("text", start, _EXCERPT_CHARS).cast("binary").alias("text"),
        )
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = candidates.withColumn("place", rank).filter(
        col("place") <= max_per_language
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def train_language_model(
    docs: DataFrame,
    max_per_language: int = 2000,
    n_hidden: int = 8,
    steps: int = 300,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train the network on 400-character excerpts from at most ``max_per_language`` documents per language.

    Sampling is class-balanced, so rare and common languages get equal weight. Rows with no label or no letters are
    ignored. ``n_hidden`` is the hidden size per direction; increase it and ``steps`` when there are many languages.
    """
    labelled = docs.select(
        col(label_col).cast("string").alias("lang"), col(text_col).alias("text")
    )
    sample = _sample_excerpts(labelled.dropna(), max_per_language)
    languages, first_rows, counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    texts = RaggedArray.of_bytes(sample["text"])
    rng = np.random.default_rng(0)
    network = ByteGru.initial(n_hidden, len(languages), rng)

    def compute_gradients() -> list[np.ndarray]:
        labels = rng.integers(len(languages), size=_WINDOWS_PER_STEP)
        rows = first_rows[labels] + rng.integers(counts[labels])
        # Include short windows so that the model also handles short documents.
        widths = np.minimum(
            rng.integers(4, 2 * _TRAINING_BYTES, len(rows)), texts.lengths[rows]
        )
        starts = texts.offsets[rows] + rng.integers(texts.lengths[rows] - widths + 1)
        return network.gradients(
            _windows(texts.values, starts, starts + widths, _TRAINING_BYTES), labels
        )

    if len(languages) > 1:
        adam(network.weights, compute_gradients, steps, rate=0.03)
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), using the full text as the only input. Does not shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Rows are processed independently, so duplicates are preserved.
    """
    if not model.languages:
        return with_struct_fields(
            docs, struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        )

    def predict(column: pa.Array) -> pa.Array:
        texts = RaggedArray.of_bytes(column)
        probabilities = model.probabilities(texts)
        label_ids = np.where(
            texts.lengths > 0, probabilities.argmax(1), len(model.languages)
        )
        predictions = pa.array([*model.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(probabilities.max(1))], ["lang_pred", "score"]
        )

    text = col(text_col)
    # Mark the UDF nondeterministic so the optimizer does not copy it into a later filter and run inference twice.
    predict_udf = arrow_udf(
        predict, "lang_pred STRING, score DOUBLE"
    ).asNondeterministic()
    return with_struct_fields(
        docs, predict_udf(when(text.rlike(_LETTER), text.cast("binary")))
    )
