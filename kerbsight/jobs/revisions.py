"""Merge corrected, late-arriving and deleted label files into an existing clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbsight.jobs.extract import CLEAN_TABLE, IMAGE_TABLE, extracted_heights
from kerbsight.operators.dataset import revisions
from kerbsight.operators.extraction.images import MEASURED_IMAGES_SCHEMA
from kerbsight.sinks.upserts import UpsertTable
from kerbsight.sources.clean import read_clean
from kerbsight.storage import join_path


class CleanTable:
    """The clean table in an extraction's output folder, with merged revisions applied.

    A merge writes only the revised frames, in one atomic commit, so its cost scales with the batch and a failure leaves
    the table unchanged. Revisions are stored inside the table's folder, and a new extraction discards them.
    """

    def __init__(self, spark: SparkSession, extraction_dir: str) -> None:
        self.spark = spark
        self.folder = extraction_dir
        location = join_path(extraction_dir, CLEAN_TABLE, "_revisions")
        self._revised = UpsertTable(
            spark, location, revisions.REVISED_FRAMES_SCHEMA, ["image_id"]
        )

    def read(self) -> DataFrame:
        """Return the current rows with their ``revision_id``, which is null for rows from an original label file."""
        original = read_clean(self.spark, join_path(self.folder, CLEAN_TABLE))
        return revisions.overlay_revisions(original, self._revised.read())

    def revised_frames(self) -> DataFrame:
        """Return the current rows of revised frames only. Each frame also has a row with a null ``class``."""
        return self._revised.read()

    def quarantined_revisions(self) -> DataFrame:
        """Return the label files whose current version is malformed, leaving their frames with no clean rows."""
        malformed = self._revised.read().filter("state = 'malformed'")
        return malformed.selectExpr(
            "concat(image_id, '.txt') AS file_name", "revision_id", "edited_at"
        )

    def merge(
        self, label_revisions: DataFrame, label_files: DataFrame, calib_files: DataFrame
    ) -> None:
        """Apply a batch of revisions. Merges are idempotent and independent of batch order.

        ``label_files`` supplies only the timestamps of the original files. Images are not reread.
        """
        latest_revisions = revisions.effective_revisions(label_files, label_revisions)
        image_sizes = self.spark.read.schema(MEASURED_IMAGES_SCHEMA).parquet(
            join_path(self.folder, IMAGE_TABLE)
        )
        pending = revisions.unapplied_revisions(latest_revisions, self._revised.read())
        heights = extracted_heights(self.spark, self.folder)
        self._revised.upsert(
            revisions.revise_frames(pending, image_sizes, calib_files, heights)
        )
