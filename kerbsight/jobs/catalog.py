"""Incrementally update the catalog of training runs as their files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros

from kerbsight.operators.experiments.artifacts import run_artifacts
from kerbsight.operators.experiments.catalog import (
    CATALOG_SCHEMA,
    FILE_METADATA_SCHEMA,
    build_catalog_rows,
    extract_file_metadata,
)
from kerbsight.sinks.upserts import UpsertTable
from kerbsight.storage import checkpoint, join_path


class RunCatalog:
    """A persistent catalog with one row per run, plus a manifest of the ingested files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._runs = UpsertTable(
            spark, join_path(location, "runs"), CATALOG_SCHEMA, ["run"]
        )
        self._files = UpsertTable(
            spark, join_path(location, "files"), FILE_METADATA_SCHEMA, ["run", "path"]
        )

    def read(self) -> DataFrame:
        return self._runs.read()

    def load_batch(self, run_files: DataFrame) -> None:
        """Parse a batch of files and upsert the affected runs. This operation is idempotent.

        The manifest is committed last, so after a failure between commits the files count as new and are reloaded.
        """
        batch_metadata = checkpoint(extract_file_metadata(run_files))
        existing_metadata = self._files.read(only=batch_metadata.select("run")).join(
            batch_metadata, "path", "left_anti"
        )
        self._runs.upsert(
            build_catalog_rows(batch_metadata.unionByName(existing_metadata))
        )
        self._files.upsert(batch_metadata)

    def update(self, run_files: DataFrame, n_batches: int = 1) -> None:
        """Load new or modified files, oldest first, in roughly equal batches that are committed independently."""
        ingested = self._files.read().select("path", "modified_at")
        pending = run_artifacts(run_files.select("path", "modified_at")).join(
            ingested, ingested.columns, "left_anti"
        )
        quantiles = [(batch + 1) / n_batches for batch in range(n_batches)]
        upper_bounds = (
            pending.select(
                percentile_approx(unix_micros("modified_at"), quantiles)
            ).first()[0]
            or []
        )
        start = -(2**63)
        for end in sorted(set(upper_bounds)):
            in_batch = unix_micros("modified_at").between(start, end)
            self.load_batch(
                run_files.filter(in_batch).join(ingested, ingested.columns, "left_anti")
            )
            start = end + 1
