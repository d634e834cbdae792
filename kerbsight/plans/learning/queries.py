"""Queries that fit models to the labels, detection matches and training logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.classes import CLASS_IDS, RARE_CLASSES
from kerbsight.jobs.extract import RawInputs, recalibrate
from kerbsight.models import distance, effects, forecast, miss_risk, shapes
from kerbsight.operators.experiments.reports import metric_reports, saved_reports
from kerbsight.plans.experiments.queries import run_arguments, training_epochs
from kerbsight.plans.views import clean_view, confident_matches, objects_by_saved_split
from kerbsight.schemas import CLEAN_COLUMNS
from kerbsight.sources.inputs import read_input
from kerbsight.storage import checkpoint, scratch_folder


def fit_class_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class heights used in the pinhole formula and evaluate them against the fixed defaults."""
    return distance.fit_class_heights(objects_by_saved_split(spark, data_dir))


def distance_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a distance model on box, class and camera features, then predict on the validation split."""
    objects = checkpoint(
        distance.filter_measurable_objects(
            objects_by_saved_split(spark, data_dir)
        ).filter("split IN ('train', 'val')")
    )
    model = distance.fit_distance_model(objects)
    model.save(spark, output or scratch_folder(spark, "distance-model"))
    return distance.predict_distances(objects.filter("split = 'val'"), model).select(
        "file_name",
        "record_id",
        "class",
        "true_distance_m",
        "fallback_distance_m",
        "predicted_distance_m",
    )


def miss_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each object's risk of being missed from its class, size, distance and occlusion."""
    return miss_risk.predict_miss_risk(
        confident_matches(spark, data_dir, miss_risk.LABEL_FIELDS)
    )


def final_accuracy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each run's best mAP50-95 from its first ten epochs and its hyperparameters."""
    return forecast.forecast_final_accuracy(
        training_epochs(spark, data_dir), run_arguments(spark, data_dir)
    )


def architecture_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each architecture's effect on mAP50-95.

    Controls for epochs, batch size, image size, learning rate and layer freezing.
    """
    metrics = metric_reports(saved_reports(read_input(spark, data_dir, "run_files")))
    logs = training_epochs(spark, data_dir), run_arguments(spark, data_dir)
    return effects.fit_architecture_effects(
        effects.build_observations(
            read_input(spark, data_dir, "experiment_runs"), metrics, *logs
        )
    )
