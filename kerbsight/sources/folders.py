"""Read folders of raw files as DataFrames with one row per file.

Spark's file sources skip zero-byte files, but an empty label file represents a frame with no objects. They also read
entire images when only the header is needed. Folders are therefore listed and read directly in executor tasks.

The ``read_*`` functions accept one or more folders, or the equivalent table if the location ends in ``.parquet``.
Readers for flat folders also accept a ``.list`` manifest with one full file URI per line, such as an inventory.

For a mounted folder, the listing task streams only file names; sizes and modification times are fetched in parallel.
HDFS and object stores return a full listing at once, so very large datasets there need many folders or a manifest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    explode,
    lit,
    regexp_replace,
    substring_index,
)

from kerbsight.sources.tables import read_image_table, read_table_at
from kerbsight.storage import (
    FileEntry,
    FileClient,
    checkpoint,
    qualify_uri,
    repartition_files,
)

Location = str | Sequence[str]

_ENTRY_SCHEMA = (
    "folder STRING, name STRING, is_file BOOLEAN, length BIGINT, modified_us BIGINT"
)
_ARROW_ENTRY = pa.struct(
    {
        "folder": pa.string(),
        "name": pa.string(),
        "is_file": pa.bool_(),
        "length": pa.int64(),
        "modified_us": pa.int64(),
    }
)
_ARROW_DETAILS = pa.struct({"length": pa.int64(), "modified_us": pa.int64()})
_ENTRIES_PER_BATCH = 10_000
_MAX_CONCURRENT_READS = 8


def _list_entries(folders: DataFrame, recursive: bool) -> DataFrame:
    """List folder entries with ``name`` (relative to ``folder``), ``uri`` and any listing metadata in ``details``."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = FileClient()
        for batch in batches:
            rows = (
                (folder, *entry)
                for folder in batch[0].to_pylist()
                for entry in client.entries(folder, recursive)
            )
            while chunk := list(islice(rows, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ARROW_ENTRY))

    return (
        folders.repartition(
            folders.sparkSession.sparkContext.defaultParallelism, "folder"
        )
        .mapInArrow(list_folders, _ENTRY_SCHEMA)
        .selectExpr(
            "*",
            "concat(folder, '/', name) AS uri",
            "struct(length, modified_us) AS details",
        )
    )


def _fetch_missing_metadata(uris: pa.Array, details: pa.Array) -> pa.Array:
    client = FileClient()

    def resolve_metadata(uri: str, metadata: dict | None) -> dict:
        if metadata and metadata["modified_us"] is not None:
            return metadata
        if (info := client.info(uri)).type == FileType.NotFound:
            raise FileNotFoundError(f"No such file: {uri}")
        return FileEntry.of(uri, info)._asdict()

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        return pa.array(
            list(pool.map(resolve_metadata, uris.to_pylist(), details.to_pylist())),
            _ARROW_DETAILS,
        )


def _snapshot_listing(entries: DataFrame) -> DataFrame:
    """Checkpoint a listing so that all stages and task attempts see the same files even if the folders change.

    Adds ``length`` and ``modified_at``, which are fetched only when a downstream step uses them.
    """
    snapshot = checkpoint(entries)
    listed_details = (
        "details" if "details" in snapshot.columns else lit(None).cast("string")
    )
    details = arrow_udf(_fetch_missing_metadata, "length BIGINT, modified_us BIGINT")(
        "uri", listed_details
    )
    return (
        repartition_files(snapshot, "uri", snapshot.count())
        .withColumn("details", details)
        .selectExpr(
            "* EXCEPT (details)",
            "details.length",
            "timestamp_micros(details.modified_us) AS modified_at",
        )
    )


def _folder_table(spark: SparkSession, location: Location) -> DataFrame:
    folders = [
        qualify_uri(spark, folder)
        for folder in (location if isinstance(location, list | tuple) else [location])
    ]
    client = FileClient()
    for folder in folders:
        if client.info(folder).type != FileType.Directory:
            raise FileNotFoundError(f"No such folder: {folder}")
    return spark.range(0, 1, 1, 1).select(explode(lit(folders)).alias("folder"))


def listing_from_uris(uris: DataFrame) -> DataFrame:
    """Build a listing with the :func:`list_files` schema from a ``uri`` column, without listing any folder."""
    return _snapshot_listing(
        uris.selectExpr("substring_index(uri, '/', -1) AS file_name", "uri")
    )


def list_files(spark: SparkSession, location: Location) -> DataFrame:
    """List files in folders (non-recursively) or a manifest: ``file_name``, ``uri``, ``length`` and ``modified_at``."""
    if _has_suffix(location, ".list"):
        return listing_from_uris(
            spark.read.text(str(location)).toDF("uri").filter("uri != ''").distinct()
        )
    files = _list_entries(_folder_table(spark, location), recursive=False).filter(
        "is_file"
    )
    return _snapshot_listing(files.selectExpr("name AS file_name", "uri", "details"))


def list_tree(spark: SparkSession, root: Location) -> DataFrame:
    """Recursively list the contents of each subfolder of ``root`` in parallel. ``path`` is relative to the root."""
    subfolders = (
        _list_entries(_folder_table(spark, root), recursive=False)
        .filter("NOT is_file")
        .selectExpr("uri AS folder")
    )
    tree = _list_entries(subfolders, recursive=True).selectExpr(
        "concat(substring_index(folder, '/', -1), '/', name) AS path",
        "uri",
        "is_file",
        "details",
    )
    return _snapshot_listing(tree)


def _read_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    client = FileClient()
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        for uris in batches:
            contents = pool.map(client.read, uris.to_pylist())
            yield pa.array(
                [content.decode("utf-8", "replace") for content in contents],
                pa.string(),
            )


def _read_text_column(uri_column: str) -> Column:
    return arrow_udf(_read_text_batches, "STRING")(uri_column)


def with_text_content(listing: DataFrame) -> DataFrame:
    """Read each listed file as text and return ``file_name``, ``modified_at`` and ``content``."""
    return listing.select(
        "file_name", "modified_at", _read_text_column("uri").alias("content")
    )


def _has_suffix(location: Location, suffix: str) -> bool:
    return not isinstance(location, list | tuple) and str(location).rstrip(
        "/"
    ).endswith(suffix)


def _is_table(location: Location) -> bool:
    return _has_suffix(location, ".parquet")


def read_images(spark: SparkSession, location: Location) -> DataFrame:
    """Read an image table with each file's ``content``, or list a folder with each file's ``uri`` instead."""
    if _is_table(location):
        return read_image_table(spark, location)
    return list_files(spark, location).withColumn(
        "removed_at", lit(None).cast("timestamp")
    )


def read_text_files(
    spark: SparkSession, location: Location, endings: Sequence[str] = ("txt",)
) -> DataFrame:
    """Read label or calibration files as ``file_name``, ``modified_at`` and ``content``."""
    if _is_table(location):
        return read_table_at(spark, location, "label_files")
    return with_text_content(
        list_files(spark, location).filter(
            substring_index("file_name", ".", -1).isin(*endings)
        )
    )


def read_dataset_configs(spark: SparkSession, location: Location) -> DataFrame:
    """Read dataset configs as ``config_name`` and ``content``."""
    if _is_table(location):
        return read_table_at(spark, location, "dataset_configs")
    return read_text_files(spark, location, ("yaml", "yml")).selectExpr(
        "file_name AS config_name", "content"
    )


def read_run_files(spark: SparkSession, location: Location) -> DataFrame:
    """Read the text files in a results folder with one subfolder per run. Weights and plots are skipped."""
    if _is_table(location):
        return read_table_at(spark, location, "run_files")
    files = list_tree(spark, location).filter(
        r"is_file AND path RLIKE r'/(results\.csv|args\.|metrics\.)[^/]*\z'"
    )
    return files.select(
        "path", "modified_at", _read_text_column("uri").alias("content")
    )


def read_validation_folders(
    spark: SparkSession, location: Location, outputs: str = "runs/detect"
) -> DataFrame:
    """List the ``<project>/<outputs>/*`` folders under a root, each with the text of its ``predictions.json``."""
    if _is_table(location):
        return read_table_at(spark, location, "validation_folders")
    tree = list_tree(spark, location).selectExpr(
        "*",
        "substring_index(path, '/', 1) AS project",
        "substring_index(path, '/', -1) AS dir_name",
    )
    folders = tree.filter(
        ~col("is_file")
        & (col("path") == concat_ws("/", "project", lit(outputs), "dir_name"))
    )
    prediction_files = tree.filter("is_file AND dir_name = 'predictions.json'").select(
        regexp_replace("path", r"/[^/]*\z", "").alias("path"),
        _read_text_column("uri").alias("predictions_text"),
    )
    return folders.select("path", "project", "dir_name", "modified_at").join(
        prediction_files, "path", "left"
    )
