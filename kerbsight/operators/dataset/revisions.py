"""Apply label file revisions to the clean table.

A revision holds the full file content, or null for a deletion. Conflicts are resolved by last-write-wins on edit time,
regardless of arrival order. On ties, a revision overrides the original and the highest ``revision_id`` wins.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbsight.operators.extraction.calibration import parse_calibration
from kerbsight.operators.extraction.clean import (
    FRAME_OBJECT_FIELDS,
    ParsedFiles,
    clean_rows,
    complete_frames,
)
from kerbsight.operators.extraction.labels import parse_labels
from kerbsight.operators.extraction.names import filter_text_files
from kerbsight.schemas import CLEAN_SCHEMA, CLEAN_COLUMNS
from kerbsight.storage import checkpoint

FILE_STATE = "CASE WHEN objects IS NULL THEN 'deleted' WHEN malformed THEN 'malformed' ELSE 'ok' END"

# Each revised frame has its clean rows, plus one metadata row (non-null ``state``) that records the applied revision.
REVISED_FRAMES_SCHEMA = (
    f"{CLEAN_SCHEMA}, revision_id BIGINT, edited_at TIMESTAMP, state STRING"
)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each label file."""
    latest_expr = expr("max(struct(edited_at, revision_id, content)) AS newest")
    return (
        filter_text_files(revisions)
        .groupBy("file_name")
        .agg(latest_expr)
        .select("file_name", "newest.*")
    )


def effective_revisions(label_files: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revisions that replace, delete or create a label file, ignoring any older than the original."""
    originals = label_files.select("file_name", "modified_at")
    joined = latest_revisions(revisions).join(originals, "file_name", "left")
    return joined.filter("modified_at IS NULL OR edited_at >= modified_at").drop(
        "modified_at"
    )


def current_label_files(label_files: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``content`` of each label file after applying all revisions."""
    revised = latest_revisions(revisions).withColumnRenamed("content", "revised")
    content_expr = "if(modified_at IS NULL OR edited_at >= modified_at, revised, content) AS content"
    return (
        label_files.join(revised, "file_name", "full")
        .selectExpr("file_name", content_expr)
        .filter("content IS NOT NULL")
    )


def unapplied_revisions(revisions: DataFrame, revised_frames: DataFrame) -> DataFrame:
    """Filter effective ``revisions`` to those newer than any revision already applied to their frame."""
    applied = revised_frames.filter("state IS NOT NULL").selectExpr(
        "concat(image_id, '.txt') AS file_name",
        "struct(edited_at, revision_id) AS applied",
    )
    joined = revisions.join(applied, "file_name", "left")
    return joined.filter(
        "applied IS NULL OR struct(edited_at, revision_id) > applied"
    ).drop("applied")


def revise_frames(
    revisions: DataFrame,
    measured_images: DataFrame,
    calib_files: DataFrame,
    heights: Mapping[str, float],
) -> DataFrame:
    """Build :data:`REVISED_FRAMES_SCHEMA` rows from effective ``revisions``, parsing only the affected files."""
    parsed = parse_labels(
        revisions,
        FRAME_OBJECT_FIELDS,
        {name: index for index, name in enumerate(heights)},
    )
    versions = checkpoint(parsed.withColumn("state", expr(FILE_STATE)).drop("faults"))
    cameras = parse_calibration(calib_files.join(versions, "file_name", "left_semi"))
    frames = complete_frames(
        ParsedFiles(measured_images, versions, cameras), also=["revision_id"]
    )
    return clean_rows(frames, ["revision_id"], heights).unionByName(
        versions.select("image_id", "revision_id", "edited_at", "state"),
        allowMissingColumns=True,
    )


def overlay_revisions(clean: DataFrame, revised_frames: DataFrame) -> DataFrame:
    """Replace the rows of revised frames in the clean table and add a ``revision_id`` column."""
    unchanged = clean.join(
        revised_frames.filter("state IS NOT NULL"), "image_id", "left_anti"
    )
    revised = revised_frames.filter("state IS NULL").select(
        *CLEAN_COLUMNS, "revision_id"
    )
    return revised.unionByName(unchanged, allowMissingColumns=True)
