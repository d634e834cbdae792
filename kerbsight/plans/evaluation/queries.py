"""Queries that post-process the prediction log and evaluate it against the labels."""

from __future__ import annotations

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.concurrency import run_concurrently
from kerbsight.functions.columns import union_all
from kerbsight.jobs import reports
from kerbsight.jobs.extract import RawInputs
from kerbsight.operators.dataset.revisions import current_label_files
from kerbsight.operators.evaluation import (
    bootstrap,
    calibration,
    consensus,
    coverage,
    curves,
    head_to_head,
    matching,
    predictions,
    summaries,
)
from kerbsight.operators.evaluation.matching import IOU_PCTS, ground_truth
from kerbsight.operators.evaluation.scenes import group_scenes
from kerbsight.operators.experiments.artifacts import run_arguments
from kerbsight.operators.experiments.comparisons import run_pairs
from kerbsight.operators.experiments.reports import metric_reports, saved_reports
from kerbsight.operators.extraction.clean import (
    ParsedFiles,
    clean_rows,
    complete_frames,
    parse_files,
)
from kerbsight.operators.extraction.labels import LOCATION
from kerbsight.plans.extraction.queries import camera_intrinsics
from kerbsight.plans.views import all_matches, confident_matches, scored_truth
from kerbsight.session import EAGER_SHUFFLE_CLEANUP, default_settings
from kerbsight.sinks.tables import write_table
from kerbsight.sources.inputs import read_input
from kerbsight.storage import checkpoint, join_path, scratch_folder

_EXPORT_SCORES_SCHEMA = (
    "config_name STRING, run STRING, class_id INT, class_name STRING, model STRING, n_images BIGINT, "
    "n_unscored BIGINT, n_truth BIGINT, n_predictions BIGINT, score_pct INT, precision DOUBLE, recall DOUBLE, "
    "f1_score DOUBLE, ap50 DOUBLE, ap50_95 DOUBLE"
)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "predictions")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "label_files")


def prediction_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each run's valid, empty, invalid and duplicate rows, and quarantine the invalid ones."""
    predictions_df = _read_predictions(spark, data_dir)
    outcomes = predictions.prediction_validation(
        predictions_df, _read_labels(spark, data_dir)
    )
    output = output or scratch_folder(spark, "prediction-audit")
    return reports.write_with_quarantine(
        outcomes, predictions.rejected_predictions(predictions_df), output, "outcomes"
    )


def ingest_prediction_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ``predictions.json`` files of all validation folders into one table of boxes."""
    folders = read_input(spark, data_dir, "validation_folders")
    return reports.ingest_prediction_files(
        folders, output or scratch_folder(spark, "prediction-files")
    )


def iou_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each predicted box with the ground-truth objects it overlaps at an IoU of at least 0.1."""
    scenes = group_scenes(_read_predictions(spark, data_dir), store_sizes=True)
    return matching.iou_pairs(scenes, scored_truth(spark, data_dir, scenes))


def match_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each detection as a true or false positive at each of ten IoU thresholds."""
    return matching.match_detections(all_matches(spark, data_dir, IOU_PCTS))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve per run and class at IoU 0.5."""
    return curves.pr_curve(all_matches(spark, data_dir))


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the per-class score thresholds that maximise recall at 80, 90 and 95 percent precision."""
    return curves.operating_points(all_matches(spark, data_dir))


def confidence_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 as functions of the score threshold."""
    return curves.confidence_curves(all_matches(spark, data_dir))


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 at each run's best overall threshold."""
    return curves.precision_recall_f1(all_matches(spark, data_dir))


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision with a guaranteed error bound, using compact summaries mergeable across shards."""
    return summaries.approx_average_precision(all_matches(spark, data_dir, IOU_PCTS))


def map_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95 percent bootstrap confidence interval for each run's mAP50."""
    return bootstrap.map_confidence_intervals(all_matches(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a detection with a given score is a true positive, per run and class."""
    return calibration.score_calibration(all_matches(spark, data_dir))


def variant_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the objects that each variant newly detects or newly misses relative to its baseline."""
    pairs = run_pairs(read_input(spark, data_dir, "experiment_runs"))
    return head_to_head.variant_regressions(confident_matches(spark, data_dir), pairs)


def footage_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline and variant detections on unlabelled footage and measure their agreement."""
    pairs = run_pairs(read_input(spark, data_dir, "experiment_runs"))
    return head_to_head.compare_detections(
        _read_predictions(spark, data_dir), _read_labels(spark, data_dir), pairs
    )


def consensus_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster overlapping boxes from all runs into objects to show where detectors agree."""
    return consensus.consensus_boxes(_read_predictions(spark, data_dir))


def approx_image_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches of the images in which each class was detected, and merge them into totals."""
    path = join_path(output or scratch_folder(spark, "coverage"), "daily_sketches")
    return coverage.coverage_totals(
        write_table(coverage.daily_coverage(_read_predictions(spark, data_dir)), path)
    )
