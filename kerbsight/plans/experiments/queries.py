"""Queries that load training and validation artifacts and compare the runs of each experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbsight.jobs.catalog import RunCatalog
from kerbsight.jobs.reports import write_validation_reports, write_with_quarantine
from kerbsight.operators.experiments import (
    artifacts,
    comparisons,
    lineage,
    progress,
    reports,
)
from kerbsight.sinks.tables import write_table
from kerbsight.sources.inputs import read_input
from kerbsight.storage import checkpoint, join_path, scratch_folder


def _read_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "run_files")


def _read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "experiment_runs")


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.saved_reports(_read_run_files(spark, data_dir))


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metric_reports(_read_reports(spark, data_dir))


def _store_comparison(df: DataFrame, output: str | None, name: str) -> DataFrame:
    return write_table(
        df, join_path(output or scratch_folder(df.sparkSession, "comparison"), name)
    )


def dedupe_run_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one log, argument file and report per run, and flag whether the duplicates match."""
    return artifacts.dedupe_run_artifacts(_read_run_files(spark, data_dir))


def training_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all training logs into a typed table with one row per run and epoch."""
    return artifacts.training_epochs(_read_run_files(spark, data_dir))


def run_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hyperparameters as a long-format table of runs, keys and values."""
    return artifacts.run_arguments(_read_run_files(spark, data_dir))


def metric_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the summary metrics from each run's saved report, and quarantine malformed reports."""
    saved = checkpoint(_read_reports(spark, data_dir))
    output = output or scratch_folder(spark, "reports")
    return write_with_quarantine(
        reports.metric_reports(saved),
        reports.malformed_reports(saved),
        output,
        "metrics",
    )


def per_class_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the per-class metrics from the saved reports, and quarantine reports with misaligned arrays."""
    saved = checkpoint(_read_reports(spark, data_dir))
    output = output or scratch_folder(spark, "reports")
    return write_with_quarantine(
        reports.per_class_metrics(saved),
        reports.unaligned_reports(saved),
        output,
        "classes",
    )


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved summary metric with the macro average of its per-class values."""
    return reports.macro_metrics(_read_reports(spark, data_dir))


def validation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each project's report from its latest validator result."""
    results, folders = (
        read_input(spark, data_dir, table)
        for table in ("validator_results", "validation_folders")
    )
    return write_validation_reports(
        results, folders, output or scratch_folder(spark, "validation")
    )


def run_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Load new run files into the stored catalog, oldest first, and return each run's present and missing artifacts."""
    catalog = RunCatalog(spark, output or scratch_folder(spark, "catalog"))
    catalog.update(_read_run_files(spark, data_dir), batches)
    return catalog.read()


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the lineage of fine-tuned runs through their initial weights, with each model's cumulative epochs."""
    return lineage.run_lineage(_read_run_files(spark, data_dir))


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-epoch change in loss and mAP, and the running maximum mAP."""
    return progress.training_curves(training_epochs(spark, data_dir))


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best and last epoch, with the gain in each half of training to show diminishing returns."""
    return progress.best_epochs(training_epochs(spark, data_dir))


def training_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-epoch and total training time in seconds, accounting for timer resets when training resumes."""
    return progress.training_time(training_epochs(spark, data_dir))


def training_plateaus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's first ten-epoch plateau, and the cost and gain of training past it."""
    return progress.training_plateaus(training_epochs(spark, data_dir))


def model_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the leaderboard of each architecture experiment, including model size, cost and accuracy."""
    specs = read_input(spark, data_dir, "model_specs")
    ranking = comparisons.model_leaderboard(
        _read_experiments(spark, data_dir), _read_metrics(spark, data_dir), specs
    )
    return _store_comparison(ranking, output, "leaderboard")


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in mAP50-95 and F1 from baseline to variant for all experiment types."""
    return comparisons.compare_runs(
        comparisons.run_pairs(_read_experiments(spark, data_dir)),
        _read_metrics(spark, data_dir),
    )


def epoch_ablation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the accuracy gain from longer training, in total and per additional epoch."""
    inputs = (
        _read_experiments(spark, data_dir),
        _read_metrics(spark, data_dir),
        training_epochs(spark, data_dir),
    )
    return _store_comparison(
        comparisons.epoch_ablation(*inputs), output, "epoch_ablation"
    )


def transfer_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a comparison of accuracy and training time between fine-tuned runs and their baselines."""
    inputs = (
        _read_experiments(spark, data_dir),
        _read_metrics(spark, data_dir),
        training_epochs(spark, data_dir),
    )
    return _store_comparison(
        comparisons.transfer_comparison(*inputs, run_arguments(spark, data_dir)),
        output,
        "transfer",
    )


def hyperparameter_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hyperparameters match and which differ across the runs of each experiment."""
    return comparisons.hyperparameter_diff(
        _read_experiments(spark, data_dir), run_arguments(spark, data_dir)
    )


def class_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metric changes from baseline to variant."""
    return comparisons.class_deltas(
        _read_experiments(spark, data_dir),
        reports.per_class_metrics(_read_reports(spark, data_dir)),
    )


def efficiency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Pareto frontier of model accuracy versus cost across all experiments."""
    specs = read_input(spark, data_dir, "model_specs")
    return comparisons.efficiency_frontier(
        _read_experiments(spark, data_dir), _read_metrics(spark, data_dir), specs
    )
