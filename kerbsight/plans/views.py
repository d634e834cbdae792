"""Intermediate views over a data directory, shared by several queries. None is written as a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbsight.jobs.extract import RawInputs
from kerbsight.operators.dataset.splits import assign_saved_split
from kerbsight.operators.evaluation.matching import Matches, ground_truth, match_scenes
from kerbsight.operators.evaluation.predictions import CONFIDENT_SCORE
from kerbsight.operators.evaluation.scenes import Scenes, group_scenes
from kerbsight.operators.extraction.clean import (
    clean_rows,
    complete_frames,
    parse_files,
)
from kerbsight.sources.inputs import read_input


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, valid frames, each with its dimensions, intrinsics and array of objects."""
    return complete_frames(parse_files(*RawInputs.from_data_folder(spark, data_dir)))


def clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table as a lazy view, so that each query computes only the columns it needs."""
    return clean_rows(frames(spark, data_dir))


def objects_by_saved_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean objects, each with its image's latest saved split assignment."""
    return assign_saved_split(
        clean_view(spark, data_dir), read_input(spark, data_dir, "saved_splits")
    )


def scored_truth(
    spark: SparkSession, data_dir: str, scenes: Scenes, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Return the ground-truth objects for images scored by at least one run."""
    return ground_truth(
        read_input(spark, data_dir, "label_files"), scenes.sizes, extra_fields
    )


def all_matches(
    spark: SparkSession, data_dir: str, iou_pcts: Sequence[int] = (50,)
) -> Matches:
    """Match all valid boxes to ground truth, with no score threshold, non-maximum suppression or detection limit."""
    scenes = group_scenes(read_input(spark, data_dir, "predictions"), store_sizes=True)
    return match_scenes(scenes, scored_truth(spark, data_dir, scenes), iou_pcts)


def confident_matches(
    spark: SparkSession,
    data_dir: str,
    extra_fields: Sequence[str] = (),
    by_class: bool = True,
) -> Matches:
    """Match boxes that meet the deployment score threshold to ground truth at IoU 0.5."""
    scenes = group_scenes(
        read_input(spark, data_dir, "predictions"), CONFIDENT_SCORE, store_sizes=True
    )
    return match_scenes(
        scenes, scored_truth(spark, data_dir, scenes, extra_fields), by_class=by_class
    )
