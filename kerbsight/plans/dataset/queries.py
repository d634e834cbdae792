"""Queries that split the clean table, export it for training and apply label revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbsight.classes import EXPORT_CLASS_IDS
from kerbsight.concurrency import run_concurrently
from kerbsight.jobs.extract import CLEAN_TABLE, RawInputs, extract
from kerbsight.jobs.revisions import CleanTable
from kerbsight.operators.dataset import funnel
from kerbsight.plans.views import clean_view, objects_by_saved_split
from kerbsight.sinks.tables import write_partitioned_table
from kerbsight.sources.clean import read_clean
from kerbsight.sources.inputs import read_input
from kerbsight.storage import join_path, scratch_folder


def _read_stored_clean(raw_inputs: RawInputs, output: str) -> DataFrame:
    extract(raw_inputs, output)
    return read_clean(raw_inputs.images.sparkSession, join_path(output, CLEAN_TABLE))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images, rows and labels that pass each stage of extraction and export."""
    return funnel.stage_counts(*RawInputs.from_data_folder(spark, data_dir))


def assign_saved_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean objects partitioned by their saved split assignment."""
    path = join_path(output or scratch_folder(spark, "saved-split"), "objects")
    stored_df = write_partitioned_table(
        objects_by_saved_split(spark, data_dir), path, "split"
    )
    return stored_df.select("file_name", "record_id", "class", "split")


def merge_label_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean table from the original labels, merge all revisions into it, and return the merged table."""
    output = output or scratch_folder(spark, "extraction")
    raw_inputs = RawInputs.from_data_folder(spark, data_dir)
    extract(raw_inputs, output)
    table = CleanTable(spark, output)
    table.merge(
        read_input(spark, data_dir, "label_revisions"),
        raw_inputs.labels,
        raw_inputs.calibration,
    )
    return table.read()
