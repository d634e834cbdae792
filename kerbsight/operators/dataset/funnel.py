"""Record counts for each stage of extraction and export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbsight.classes import EXPORT_CLASS_IDS
from kerbsight.functions.columns import is_in
from kerbsight.operators.dataset.export import with_export_status
from kerbsight.operators.dataset.splits import VAL_FRACTION
from kerbsight.operators.extraction.calibration import camera_intrinsics
from kerbsight.operators.extraction.images import measure_images
from kerbsight.operators.extraction.labels import (
    repartition_labels_by_image,
    parse_labels,
)


def stage_counts(
    images: DataFrame,
    label_files: DataFrame,
    calib_files: DataFrame,
    class_ids: Mapping[str, int] = EXPORT_CLASS_IDS,
    val_fraction: float = VAL_FRACTION,
) -> DataFrame:
    """Return the count ``n`` for each ``stage``, in a single pass over the images and without writing output."""
    exported_objects = f"filter(objects, object -> {is_in('object.class', class_ids)})"
    labels = parse_labels(
        repartition_labels_by_image(label_files), ["class"]
    ).selectExpr(
        "image_id",
        "malformed",
        "size(objects) AS n_objects",
        f"size({exported_objects}) AS n_labels",
    )
    cameras = camera_intrinsics(calib_files).selectExpr("image_id", "status AS camera")
    flagged_images = (
        measure_images(images)
        .join(labels.join(cameras, "image_id"), "image_id", "left")
        .selectExpr(
            "*",
            "(readable AND NOT malformed AND camera != 'malformed') IS TRUE AS is_clean",
        )
        .selectExpr("*", "is_clean AND n_labels > 0 AS is_split")
    )
    n_val = f"ceil(count_if(is_split) * {val_fraction}BD)"
    stage_exprs = {
        "images_found": "count(*)",
        "complete_images": "count(camera)",
        "clean_images": "count_if(is_clean)",
        "clean_rows": "sum(greatest(n_objects, 1)) FILTER (WHERE is_clean)",
        "empty_frames": "count_if(is_clean AND n_objects = 0)",
        "labels_loaded": "sum(n_labels) FILTER (WHERE is_clean)",
        "train_images": f"count_if(is_split) - {n_val}",
        "val_images": n_val,
        "missing_images": "count_if(is_split AND status = 'missing_image')",
        "clashing_images": "count_if(is_split AND status = 'name_clash')",
        "written_images": "count_if(is_split AND status = 'written')",
    }
    totals = with_export_status(flagged_images, images, among=["is_split"]).selectExpr(
        *(
            f"bigint(coalesce({count_expr}, 0)) AS {stage}"
            for stage, count_expr in stage_exprs.items()
        )
    )
    return totals.unpivot([], list(stage_exprs), "stage", "n")
