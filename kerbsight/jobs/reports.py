"""Jobs that process validation and training artifacts: reports, prediction files and the run catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbsight.concurrency import run_concurrently
from kerbsight.operators.evaluation.predictions import (
    invalid_elements,
    numbered_file_boxes,
    parse_prediction_files,
)
from kerbsight.operators.experiments.validators import (
    judged_results,
    validation_reports,
)
from kerbsight.sinks.reports import new_edition, write_metrics_reports
from kerbsight.sinks.tables import write_table
from kerbsight.storage import checkpoint, join_path


def write_with_quarantine(
    valid_df: DataFrame, rejected_df: DataFrame, output_dir: str, table: str
) -> DataFrame:
    """Write valid rows to ``<output_dir>/<table>`` and rejected rows to ``<output_dir>/quarantine``."""
    written_df, _ = run_concurrently(
        valid_df.sparkSession,
        lambda: write_table(valid_df, join_path(output_dir, table)),
        lambda: write_table(rejected_df, join_path(output_dir, "quarantine")),
    )
    return written_df


def write_validation_reports(
    validator_results: DataFrame, validation_folders: DataFrame, output_dir: str
) -> DataFrame:
    """Publish a new version of the per-project reports, the ``summary`` table and the unreadable results."""
    checked_results = checkpoint(judged_results(validator_results))
    unreadable = (
        checked_results.filter("NOT is_readable").drop("is_readable").distinct()
    )
    with new_edition(checked_results.sparkSession, output_dir) as version_dir:
        summary = write_with_quarantine(
            validation_reports(checked_results, validation_folders),
            unreadable,
            version_dir,
            "summary",
        )
        write_metrics_reports(summary, "project", version_dir)
    return summary


def ingest_prediction_files(
    validation_folders: DataFrame,
    output_dir: str,
    id_digits: int = 8,
    class_offset: int = 0,
) -> DataFrame:
    """Load all ``predictions.json`` files into ``boxes``, quarantining malformed files and invalid elements."""
    elements = checkpoint(
        parse_prediction_files(validation_folders, id_digits, class_offset)
    )
    return write_with_quarantine(
        numbered_file_boxes(elements), invalid_elements(elements), output_dir, "boxes"
    )
