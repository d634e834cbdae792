"""Data quality audits of skipped, dropped and accepted records, for tracing data loss and invalid labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from kerbsight.functions import text
from kerbsight.functions.columns import exprs, eval_once
from kerbsight.operators.extraction import labels
from kerbsight.operators.extraction.clean import (
    ParsedFiles,
    explode_frame_objects,
    object_rows,
)
from kerbsight.operators.extraction.names import filter_image_files, filter_text_files

BOX_ISSUES = {
    "no_area": "bbox_right <= bbox_left OR bbox_bottom <= bbox_top",
    "outside_image": (
        "least(bbox_left, bbox_right, bbox_top, bbox_bottom) < 0"
        " OR greatest(bbox_left, bbox_right) > image_width OR greatest(bbox_top, bbox_bottom) > image_height"
    ),
    "centre_outside": "least(bbox_cx, bbox_cy) < 0 OR bbox_cx > image_width OR bbox_cy > image_height",
    "no_depth": "true_depth_m <= 0",
    "no_focal_length": "fx IS NULL OR fx = 0",
    "repeated": "copy_no > 1",
}


def frame_inventory(
    images: DataFrame, label_files: DataFrame, calib_files: DataFrame
) -> DataFrame:
    """Report which files exist for each ``image_id`` in any of the three folders, without reading their content."""
    files = (
        filter_image_files(images)
        .selectExpr("image_id", "'image' AS source")
        .union(filter_text_files(label_files).selectExpr("image_id", "'label'"))
        .union(filter_text_files(calib_files).selectExpr("image_id", "'calib'"))
    )
    inventory = files.groupBy("image_id").agg(
        *exprs(
            "int(count_if(source = 'image')) AS n_images",
            "any(source = 'label') AS has_label",
            "any(source = 'calib') AS has_calib",
        )
    )
    return inventory.selectExpr(
        "*",
        """CASE WHEN n_images = 0 THEN 'no_image'
                WHEN NOT has_label AND NOT has_calib THEN 'no_label_no_calib'
                WHEN NOT has_label THEN 'no_label'
                WHEN NOT has_calib THEN 'no_calib'
                ELSE 'complete' END AS status""",
    )


def input_rejects(files: ParsedFiles) -> DataFrame:
    """Return one row per parse error: ``source``, ``file_name``, ``line_no``, ``reason`` and ``bad_token``."""
    image_errors = files.images.filter("NOT readable").selectExpr(
        "'image' AS source",
        "file_name",
        "-1 AS line_no",
        "if(length = 0, 'empty_file', 'bad_header') AS reason",
        "string(NULL) AS bad_token",
    )
    label_errors = files.labels.filter("malformed").selectExpr(
        "file_name", "inline_outer(faults)"
    )
    calib_errors = files.cameras.filter("status = 'malformed'")
    return image_errors.union(
        label_errors.selectExpr(
            "'label'", "file_name", "line_no", "'bad_number'", "bad_token"
        )
    ).union(calib_errors.selectExpr("'calib'", "file_name", "fault.*"))


def label_line_outcomes(label_files: DataFrame) -> DataFrame:
    """Count label lines by first token and parse outcome, to expose short lines and misspelt classes."""
    outcome = f"""CASE WHEN NOT {labels.IS_FULL_LINE} THEN 'short'
                       WHEN NOT {labels.is_target_class()} THEN 'other_class'
                       WHEN NOT {text.all_numbers(text.to_numbers(labels.NUMBER_TOKENS))} THEN 'bad_number'
                       ELSE 'kept' END"""
    outcome_struct = (
        f"named_struct('first_token', get(line.tokens, 0), 'outcome', {outcome})"
    )
    outcomes = eval_once(
        f"transform({labels.TOKENIZED_LINES}, line -> {outcome_struct})"
    )
    files = labels.with_plain_spaces(filter_text_files(label_files)).selectExpr(
        "file_name", f"{outcomes} AS lines"
    )
    lines = files.selectExpr(
        "*", "array_contains(lines.outcome, 'bad_number') AS malformed"
    ).selectExpr("file_name", "malformed", "inline(lines)")
    return (
        lines.filter("first_token IS NOT NULL")
        .groupBy(
            "first_token",
            expr(
                "if(outcome = 'kept' AND malformed, 'quarantined', outcome) AS outcome"
            ),
        )
        .agg(*exprs("count(*) AS n_lines", "count(DISTINCT file_name) AS n_files"))
    )


def box_anomalies(frames: DataFrame) -> DataFrame:
    """Return one row per object and matching :data:`BOX_ISSUES` condition."""
    duplicate_window = Window.partitionBy(
        "image_id", "file_name", "class", *labels.CORNERS
    ).orderBy("object_idx")
    issues = ", ".join(
        f"if({condition}, '{issue}', NULL)" for issue, condition in BOX_ISSUES.items()
    )
    return (
        object_rows(explode_frame_objects(frames))
        .withColumn("copy_no", row_number().over(duplicate_window))
        .selectExpr(
            "file_name", "record_id", "class", f"explode(array({issues})) AS issue"
        )
        .filter("issue IS NOT NULL")
    )
