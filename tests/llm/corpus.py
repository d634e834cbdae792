"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "north": "ka ki ko tu ta sk rk ul ik ö".split(),
    "south": "la le mi mo ra ri na ción ll é".split(),
    "east": "ду да ми ро ст ну же ко".split(),
}


def random_text(seed: int, n_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    padded = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or 0) for row in padded], DOCUMENTS_SCHEMA
    ).coalesce(3)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own, plus the edge cases ``_work`` and ``a.b``."""
    return df.withColumns({name: lit("extra") for name in (*names, "_work", "a.b")})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
