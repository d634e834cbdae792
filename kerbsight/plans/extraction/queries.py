"""Queries that read, validate and join the raw image, label and calibration files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbsight.jobs.extract import RawInputs, extract
from kerbsight.operators.extraction import audits, calibration, clean, images, labels
from kerbsight.plans.views import clean_view, frames
from kerbsight.sinks.tables import write_table
from kerbsight.sources.inputs import read_input
from kerbsight.storage import checkpoint, join_path, scratch_folder


def clean_objects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract and write the clean table: every labelled object with its box and distance features."""
    return extract(
        RawInputs.from_data_folder(spark, data_dir),
        output or scratch_folder(spark, "extraction"),
    ).clean


def image_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format and pixel dimensions of each image."""
    return images.image_dimensions(read_input(spark, data_dir, "image_files"))


def label_objects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each labelled object's box corners, 3D size, location and rotation, and quarantine malformed files."""
    parsed = checkpoint(labels.parse_labels(read_input(spark, data_dir, "label_files")))
    write_table(
        labels.malformed_files(parsed),
        join_path(output or scratch_folder(spark, "labels"), "quarantine"),
    )
    return labels.valid_objects(parsed)


def camera_intrinsics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's focal lengths and principal point."""
    return calibration.camera_intrinsics(read_input(spark, data_dir, "calib_files"))


def complete_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames that extraction keeps, with their dimensions, intrinsics and object count."""
    return frames(spark, data_dir).selectExpr(
        "file_name",
        "image_id",
        "image_width",
        "image_height",
        *calibration.INTRINSICS,
        "size(objects) AS n_objects",
    )


def empty_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames with no road users, which are excluded from all exports."""
    return clean.empty_frames(clean_view(spark, data_dir)).select(
        "file_name", "record_id"
    )


def frame_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each frame has its image, label and calibration files."""
    return audits.frame_inventory(*RawInputs.from_data_folder(spark, data_dir))


def input_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every input error that would fail a strict extraction, with its file and line."""
    rejects = audits.input_rejects(
        clean.parse_files(*RawInputs.from_data_folder(spark, data_dir))
    )
    return write_table(
        rejects, join_path(output or scratch_folder(spark, "audit"), "rejects")
    )


def label_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group label lines by first token and parse outcome to show what extraction silently drops."""
    return audits.label_line_outcomes(read_input(spark, data_dir, "label_files"))


def box_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that pass extraction but have invalid features or label lines."""
    return audits.box_anomalies(frames(spark, data_dir))
