"""Readers for the clean table and the class heights used to build it."""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.schemas import CLEAN_SCHEMA, CLEAN_COLUMNS, CLEAN_TYPES


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean table, raising an error if it does not exist or is missing a column.

    Tables processed with pandas represent missing numbers as NaN, so NaN is converted to null.
    """
    stored_columns = spark.read.parquet(str(path)).columns
    if missing := [name for name in CLEAN_COLUMNS if name not in stored_columns]:
        raise ValueError(f"{path} is not a clean table: it lacks {', '.join(missing)}")
    columns = (
        f"nanvl({name}, NULL) AS {name}" if dtype == "DOUBLE" else name
        for name, dtype in CLEAN_TYPES.items()
    )
    return spark.read.schema(CLEAN_SCHEMA).parquet(str(path)).selectExpr(*columns)


def read_class_heights(spark: SparkSession, path: str) -> dict[str, float]:
    """Read a table with one row per class into the ``class`` to ``height_m`` mapping that extraction expects."""
    return dict(
        sorted(
            spark.read.schema("class STRING, height_m DOUBLE")
            .parquet(str(path))
            .collect()
        )
    )
