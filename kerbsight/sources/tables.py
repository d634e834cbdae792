"""Read Parquet tables with their declared schemas."""

from __future__ import annotations

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbsight import schemas
from kerbsight.storage import join_path, materialize

_AS_STORED_METADATA = {"as_stored": True}


def table_location(data_dir: str, table: str) -> str:
    """Return the path within ``data_dir`` of a table declared in :data:`kerbsight.schemas.TABLES`."""
    return join_path(data_dir, f"{table}.parquet")


def read_table_at(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[table]).parquet(str(location))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table_at(spark, table_location(data_dir, table), table)


def read_image_table(spark: SparkSession, location: str) -> DataFrame:
    """Read an image table, tagging ``content`` with column metadata that is dropped if the bytes are transformed."""
    return read_table_at(spark, location, "image_files").withMetadata(
        "content", _AS_STORED_METADATA
    )


def content_positions(images: DataFrame) -> DataFrame:
    """Map each ``file_name`` to the Parquet ``source_file`` and ``source_row`` where a task can fetch its ``content``.

    Images that were not read directly from a table are materialized first.
    """
    source_file_expr = (
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS source_file"
    )
    position_exprs = (
        "file_name",
        source_file_expr,
        "_metadata.row_index AS source_row",
    )
    if images.schema["content"].metadata == _AS_STORED_METADATA:
        with suppress(AnalysisException):
            return images.selectExpr(*position_exprs)
    return materialize(images.select("file_name", "content")).selectExpr(
        *position_exprs
    )
