"""Build the clean table: one row per object, or per empty frame, with bounding box and distance features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbsight.classes import CLASS_HEIGHTS_M, CLASS_IDS, EMPTY_CLASS
from kerbsight.functions.columns import named_exprs
from kerbsight.operators.extraction.calibration import INTRINSICS, parse_calibration
from kerbsight.operators.extraction.features import add_all_features
from kerbsight.operators.extraction.images import measure_images
from kerbsight.operators.extraction.labels import (
    CORNERS,
    LOCATION,
    repartition_labels_by_image,
    parse_labels,
)
from kerbsight.schemas import CLEAN_COLUMNS

FRAME_OBJECT_FIELDS = ("object_idx", "class", *CORNERS, *LOCATION)

# The clean table stores an object's index within its label file only as the suffix of ``record_id``.
OBJECT_IDX = "try_cast(substring_index(record_id, '_', -1) AS INT)"


class ParsedFiles(NamedTuple):
    """Parsed image, label and calibration files, with one row per file, including invalid files."""

    images: DataFrame
    labels: DataFrame
    cameras: DataFrame


def parse_files(
    images: DataFrame,
    label_files: DataFrame,
    calib_files: DataFrame,
    classes: Iterable[str] = CLASS_IDS,
) -> ParsedFiles:
    repartition_by_image = not label_files.isStreaming
    class_ids = {name: index for index, name in enumerate(classes)}
    label_files = (
        repartition_labels_by_image(label_files)
        if repartition_by_image
        else label_files
    )
    labels = parse_labels(label_files, FRAME_OBJECT_FIELDS, class_ids)
    return ParsedFiles(
        measure_images(images),
        labels,
        parse_calibration(calib_files, repartition_by_image),
    )


def complete_frames(files: ParsedFiles, also: Sequence[str] = ()) -> DataFrame:
    """Return one row per readable image whose label and calibration files exist and are not malformed.

    Each frame has the image's name and size, its intrinsics, its ``objects`` and the label columns named in ``also``.
    Images sharing an ``image_id`` each produce a frame. Every input has one row per file, so the joins cannot skew.
    """
    labels = files.labels.filter("NOT malformed").select("image_id", "objects", *also)
    cameras = files.cameras.filter("status != 'malformed'").select(
        "image_id", *INTRINSICS
    )
    images = files.images.filter("readable").select(
        "image_id", "file_name", "image_width", "image_height"
    )
    return labels.join(cameras, "image_id").join(images, "image_id")


def explode_frame_objects(
    frames: DataFrame, heights: Mapping[str, float] = CLASS_HEIGHTS_M
) -> DataFrame:
    """Explode frames into object rows with ``record_id`` and all features. A frame without objects keeps one row."""
    identity_exprs = {
        "record_id": "concat(image_id, '_', coalesce(string(object_idx), 'empty'))",
        "class": f"coalesce(class, '{EMPTY_CLASS}')",
    }
    objects = frames.selectExpr("* EXCEPT (objects)", "inline_outer(objects)")
    return add_all_features(objects.withColumns(named_exprs(**identity_exprs)), heights)


def clean_rows(
    frames: DataFrame,
    also: Sequence[str] = (),
    heights: Mapping[str, float] = CLASS_HEIGHTS_M,
) -> DataFrame:
    """Convert frames to clean table rows, appending the frame columns named in ``also``."""
    return explode_frame_objects(frames, heights).selectExpr(*CLEAN_COLUMNS, *also)


def clean_objects(
    images: DataFrame,
    label_files: DataFrame,
    calib_files: DataFrame,
    heights: Mapping[str, float] = CLASS_HEIGHTS_M,
) -> DataFrame:
    """Build the clean table from raw image, label and calibration files, for the classes in ``heights``."""
    return clean_rows(
        complete_frames(parse_files(images, label_files, calib_files, heights)),
        heights=heights,
    )


def object_rows(clean: DataFrame) -> DataFrame:
    return clean.filter(f"class != '{EMPTY_CLASS}'")


def empty_frames(clean: DataFrame) -> DataFrame:
    return clean.filter(f"class = '{EMPTY_CLASS}'")
