"""Profiles of the objects, frames and cameras in the clean table."""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.operators.dataset import profiles
from kerbsight.plans.views import clean_view


def class_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency, box size, shape and distance statistics per class and overall."""
    return profiles.class_statistics(clean_view(spark, data_dir))


def fallback_distance_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the camera-only distance estimate by class, formula and range."""
    return profiles.fallback_distance_error(clean_view(spark, data_dir))


def box_position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 16 by 16 heatmap of box positions in the image for each class."""
    return profiles.box_position_heatmap(clean_view(spark, data_dir))


def camera_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data volume, field of view and distance bias of each camera configuration in the dataset."""
    return profiles.camera_profiles(clean_view(spark, data_dir))


def frame_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's per-class object counts and its nearest road user."""
    return profiles.frame_summaries(clean_view(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the box and distance features per class."""
    return profiles.approx_feature_quantiles(clean_view(spark, data_dir))
