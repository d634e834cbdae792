"""Build the clean table from raw image, label and calibration folders."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kerbsight.classes import CLASS_HEIGHTS_M
from kerbsight.concurrency import run_concurrently
from kerbsight.models.distance import class_heights
from kerbsight.operators.dataset.splits import assign_split
from kerbsight.operators.extraction.audits import input_rejects
from kerbsight.operators.extraction.clean import (
    ParsedFiles,
    clean_rows,
    complete_frames,
    object_rows,
    parse_files,
)
from kerbsight.sinks.tables import write_table
from kerbsight.sources.clean import read_class_heights
from kerbsight.sources.folders import Location, read_images, read_text_files
from kerbsight.sources.inputs import read_input
from kerbsight.storage import FileClient, checkpoint, join_path, qualify_uri

# Tables written to the extraction output folder.
CLEAN_TABLE = "clean"
IMAGE_TABLE = "image_sizes"
QUARANTINE_TABLE = "quarantine"
HEIGHTS_TABLE = "class_heights"
# Sidecar file recording the classes and heights used to build the clean table.
CLASSES_FILE = "classes.json"

log = logging.getLogger(__name__)


class RawInputs(NamedTuple):
    """The three raw input folders as DataFrames with one row per file."""

    images: DataFrame
    labels: DataFrame
    calibration: DataFrame

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        images: Location,
        labels: Location,
        calibration: Location,
    ) -> RawInputs:
        """Read each input from one or more folders, a ``.list`` of files or a ``.parquet`` table."""
        return cls(
            read_images(spark, images),
            read_text_files(spark, labels),
            read_text_files(spark, calibration),
        )

    @classmethod
    def from_data_folder(cls, spark: SparkSession, data_dir: str) -> RawInputs:
        return cls(
            *(
                read_input(spark, data_dir, table)
                for table in ("image_files", "label_files", "calib_files")
            )
        )


class InvalidInputError(ValueError):
    """Raised in strict mode when an input file is unreadable or malformed."""


@dataclass(frozen=True)
class ExtractionResult:
    """The output tables and counts of an extraction."""

    clean: DataFrame
    quarantine: DataFrame
    images_found: int
    rows_written: int


def extract(
    raw: RawInputs,
    output_dir: str,
    strict: bool = False,
    single_file: bool = False,
    heights: Mapping[str, float] = CLASS_HEIGHTS_M,
) -> ExtractionResult:
    """Write the clean, quarantine and image size tables, overwriting any existing versions.

    ``heights`` maps the classes to keep to their real heights in metres. Each raw file is read once, and later
    label revision merges use the stored sizes instead of the images. With ``strict``, any invalid input fails the job
    before the clean table is modified. ``single_file`` writes the clean table as one file.
    """
    return _write_tables(
        _parse_and_materialize(raw, output_dir, heights),
        output_dir,
        heights,
        strict,
        single_file,
    )


def recalibrate(
    raw: RawInputs, splits: DataFrame, classes: Sequence[str], output_dir: str
) -> tuple[ExtractionResult, DataFrame]:
    """Extract the given classes using heights estimated from the images that ``splits`` assigns to ``train``.

    Also writes and returns the class heights table for reuse in later extractions.
    """
    files = _parse_and_materialize(raw, output_dir, classes)
    heights_path = join_path(output_dir, HEIGHTS_TABLE)
    objects = assign_split(object_rows(clean_rows(complete_frames(files))), splits)
    heights = write_table(class_heights(objects, classes), heights_path)
    return (
        _write_tables(
            files, output_dir, read_class_heights(splits.sparkSession, heights_path)
        ),
        heights,
    )


def extracted_heights(spark: SparkSession, output_dir: str) -> dict[str, float]:
    """Read the class-to-height mapping from an extraction's output folder."""
    return json.loads(
        FileClient().read(join_path(qualify_uri(spark, output_dir), CLASSES_FILE))
    )


def _parse_and_materialize(
    raw: RawInputs, output_dir: str, classes: Iterable[str]
) -> ParsedFiles:
    images, labels, cameras = parse_files(*raw, classes)
    return ParsedFiles(
        *run_concurrently(
            images.sparkSession,
            lambda: write_table(images, join_path(output_dir, IMAGE_TABLE)),
            lambda: checkpoint(labels),
            lambda: checkpoint(cameras),
        )
    )


def _write_tables(
    files: ParsedFiles,
    output_dir: str,
    heights: Mapping[str, float],
    strict: bool = False,
    single_file: bool = False,
) -> ExtractionResult:
    spark = files.images.sparkSession

    def write_quarantine() -> DataFrame:
        return write_table(
            input_rejects(files), join_path(output_dir, QUARANTINE_TABLE)
        )

    def write_clean() -> DataFrame:
        clean_df = clean_rows(complete_frames(files), heights=heights)
        return write_table(
            clean_df, join_path(output_dir, CLEAN_TABLE), single_file=single_file
        )

    if strict:
        quarantine = write_quarantine()
        _raise_if_quarantined(quarantine)
        clean, images_found = run_concurrently(spark, write_clean, files.images.count)
    else:
        clean, quarantine, images_found = run_concurrently(
            spark, write_clean, write_quarantine, files.images.count
        )
    FileClient().write(
        join_path(qualify_uri(spark, output_dir), CLASSES_FILE),
        json.dumps(dict(heights)).encode(),
    )
    result = ExtractionResult(clean, quarantine, images_found, clean.count())
    log.info(
        "Found %d images and wrote %d clean rows to %s",
        result.images_found,
        result.rows_written,
        output_dir,
    )
    return result


def _raise_if_quarantined(quarantine: DataFrame) -> None:
    if error := quarantine.orderBy("source", "file_name", "line_no").first():
        location = (
            error.file_name
            if error.line_no < 0
            else f"{error.file_name}, line {error.line_no + 1}"
        )
        raise InvalidInputError(
            f"{error.reason} in {error.source} file {location}; the quarantine table lists all faults"
        )
