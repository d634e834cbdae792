"""Writers for result tables that are overwritten on each run."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter

from kerbsight.functions.text import sanitize_path_segment
from kerbsight.storage import FileClient, qualify_uri

# Entries that Spark writes to a table directory: data files, partition directories, markers and checksums.
_TABLE_ENTRY_PATTERN = re.compile(r"part-.*|[^=]+=.*|_.*|\..*\.crc|\.spark-staging-.*")


def table_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise ``FileExistsError`` if ``path`` contains anything other than a table."""
    entries = FileClient().entries(qualify_uri(df.sparkSession, path))
    if unexpected := next(
        (
            entry.name
            for entry in entries
            if not _TABLE_ENTRY_PATTERN.fullmatch(entry.name)
        ),
        None,
    ):
        raise FileExistsError(
            f"{path} is not a table and will not be overwritten: it holds {unexpected}"
        )
    return df.write.mode("overwrite").options(
        path=str(path), partitionOverwriteMode="static"
    )


def write_table(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a Parquet table and read it back.

    ``single_file`` repartitions the result to one partition, so use it only for tables that fit on one machine.
    """
    table_writer(df.repartition(1) if single_file else df, path).save(format="parquet")
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def write_partitioned_table(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write a Parquet table partitioned by a string column and read it back.

    Not every string is a valid directory name, so the files also store the original value as ``<column>_text``.
    """
    raw_col = f"{column}_text"
    output_df = df.withColumnRenamed(column, raw_col).selectExpr(
        "*", f"{sanitize_path_segment(raw_col)} AS {column}"
    )
    table_writer(output_df, path).save(format="parquet", partitionBy=column)
    stored_df = df.sparkSession.read.schema(output_df.schema).parquet(str(path))
    return stored_df.drop(column).withColumnRenamed(raw_col, column)
