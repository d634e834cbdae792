"""Helpers for joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from kerbsight.functions.columns import eval_once
from kerbsight.limits import max_broadcast_rows
from kerbsight.storage import checkpoint


def allow_skew_split(df: DataFrame, key: str) -> DataFrame:
    """Hide the existing partitioning by ``key`` from the planner, so that AQE can split skewed partitions.

    AQE only splits a join if both sides were shuffled for it and no downstream step relies on its partitioning.
    """
    return df.withColumn(key, expr(eval_once(key)))


@dataclass(frozen=True)
class CountedTable:
    """A narrow, checkpointed lookup table whose actual row count determines whether it is broadcast."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> CountedTable:
        checkpointed_df = checkpoint(df)
        return cls(checkpointed_df, checkpointed_df.count())

    def join_to(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join to ``facts``, broadcasting this table if small. Otherwise use a shuffle join and let AQE handle skew."""
        if self.size <= max_broadcast_rows(facts.sparkSession):
            return facts.join(broadcast(self.rows), list(keys), how)
        return allow_skew_split(facts.join(self.rows, list(keys), how), keys[0])


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int, weight: str = "1"
) -> CountedTable:
    """Return keys with more than ``max_rows`` rows, and how many salt buckets of that size each needs (``lanes``).

    If ``df`` is pre-aggregated, ``weight`` is the column or SQL expression that gives each row's count.
    """
    counts = (
        df.groupBy(*keys)
        .agg(expr(f"sum({weight}) AS count"))
        .filter(f"count > {max_rows}")
    )
    return CountedTable.of(
        counts.selectExpr(*keys, f"int(ceil(count / {max_rows})) AS lanes")
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    hot_keys: CountedTable | None,
    salt: Column,
) -> DataFrame:
    """Join with salted hot keys: bucket fact rows by the hash of ``salt`` and replicate lookup rows to each bucket."""
    if hot_keys is None:
        return facts.join(lookup, key, how)
    n_buckets = f"least(coalesce(lanes, 1), {4 * facts.sparkSession.sparkContext.defaultParallelism})"
    salted = hot_keys.join_to(facts, [key], "left").withColumn(
        "lane", pmod(xxhash64(salt), expr(n_buckets))
    )
    replicated = hot_keys.join_to(lookup, [key], "left").withColumn(
        "lane", expr(f"explode(sequence(0L, {n_buckets} - 1))")
    )
    return (
        salted.drop("lanes")
        .join(replicated.drop("lanes"), [key, "lane"], how)
        .drop("lane")
    )
