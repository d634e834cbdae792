"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, shiftrightunsigned, transform, xxhash64

from kerbsight.session import default_settings


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df)
    df = df.withColumn(temp_col, struct)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a join key from the id and a content hash, so results join back even if ids are null or duplicated."""
    return F.struct(col(id_col).alias("id"), xxhash64(*content_cols).alias("content"))


def left_join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left-join ``results``, which must have at most one row per value of its ``key`` column.

    A shuffle hash join with the narrow results as the build side avoids sorting the texts in ``df``.
    """
    key_col = unique_column_name(df)
    df = df.withColumn(key_col, join_key).drop(
        *(column for column in results.columns if column != "key")
    )
    return df.join(
        results.withColumnRenamed("key", key_col).hint("shuffle_hash"), key_col, "left"
    ).drop(key_col)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, selected and ordered by a hash of all columns."""
    sample_key = uniform(F.struct(*df.columns))
    # Pre-filter to keep the final top-k small, regardless of the number of input partitions.
    return (
        df.filter(sample_key < 2 * max_rows / max(df.count(), 1))
        .distinct()
        .orderBy(sample_key)
        .limit(max_rows)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it for every element of an array."""
    return transform(array(value), body)[0]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Cap the Arrow batch size for actions in the block. Sending a batch to Python keeps several copies in memory."""
    return default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})
