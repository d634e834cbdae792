"""Compare baseline and variant runs on their shared images."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sort_array, struct

from kerbsight.functions.columns import exprs
from kerbsight.functions.overlaps import match_boxes
from kerbsight.operators.evaluation.matching import Matches
from kerbsight.operators.evaluation.predictions import CONFIDENT_SCORE
from kerbsight.operators.evaluation.scenes import pack_boxes
from kerbsight.operators.evaluation.suppression import Postprocessing, final_scenes
from kerbsight.operators.extraction.names import filter_text_files
from kerbsight.operators.skew import CountedTable
from kerbsight.storage import checkpoint

_ARMS = ("baseline", "variant")
_PAIR_KEYS = ["baseline_run", "variant_run"]


def _join_shared_images(scenes: DataFrame, run_pairs: DataFrame) -> DataFrame:
    """Return one row per run pair and shared image, with non-key columns in ``baseline`` and ``variant`` structs.

    Run pairs are joined to the variant scenes first, then to the baseline scenes on run and image. This avoids
    replicating an entire baseline for every experiment that shares it.
    """
    payload = struct(*scenes.drop("run", "image_id").columns)
    scenes = checkpoint(scenes.select("run", "image_id", payload.alias("others")))
    baselines, variants = (scenes.toDF(f"{arm}_run", "image_id", arm) for arm in _ARMS)
    pairs = CountedTable.of(run_pairs.select(*_PAIR_KEYS).distinct())
    return pairs.join_to(variants, ["variant_run"]).join(
        baselines, ["baseline_run", "image_id"]
    )


def _join_experiments(run_pairs: DataFrame, counts: DataFrame) -> DataFrame:
    return run_pairs.join(counts, _PAIR_KEYS).select("experiment_id", *counts.columns)


def variant_regressions(matches: Matches, run_pairs: DataFrame) -> DataFrame:
    """Count the objects on shared images detected by both runs, only one, or neither, per run pair and class."""
    scene_matches = matches.scenes.filter("size(objects) > 0").selectExpr(
        "run",
        "image_id",
        "objects.class_id AS classes",
        "array_remove(taken[0], -1) AS found",
    )
    objects = (
        _join_shared_images(scene_matches, run_pairs)
        .selectExpr("*", "posexplode(variant.classes) AS (at, class_id)")
        .selectExpr(
            "*",
            "array_contains(baseline.found, at) AS was",
            "array_contains(variant.found, at) AS now",
        )
    )
    counts = objects.groupBy(*_PAIR_KEYS, "class_id").agg(
        *exprs(
            "count_if(was AND now) AS n_both",
            "count_if(was AND NOT now) AS n_lost",
            "count_if(NOT was AND now) AS n_gained",
            "count_if(NOT was AND NOT now) AS n_neither",
            "sum(int(now) - int(was)) / count(*) AS delta_recall",
        )
    )
    return _join_experiments(run_pairs, counts)


def compare_detections(
    predictions: DataFrame,
    label_files: DataFrame,
    run_pairs: DataFrame,
    settings: Postprocessing = Postprocessing(),
    min_score: float = CONFIDENT_SCORE,
) -> DataFrame:
    """Compute detection counts and agreement per run pair, separately for labelled images and unlabelled footage.

    Variant detections are matched to baseline detections at IoU 0.5, so no labels are parsed. A model that validates
    well but fails to generalise shows up as a high count of footage images with no detections.
    """
    # A box never suppresses a higher-scoring one, so the score filter can safely be applied before NMS.
    scenes = final_scenes(
        predictions, replace(settings, min_score=max(settings.min_score, min_score))
    )
    detections = scenes.packed
    if scenes.crowded is not None:
        detections = detections.unionByName(
            scenes.crowded.groupBy(*scenes.keys).agg(pack_boxes())
        )
    labelled_images = filter_text_files(label_files).selectExpr(
        "image_id", "'labelled' AS source"
    )
    detections = scenes.join_by_image(detections, labelled_images, "left").fillna(
        "footage", ["source"]
    )

    match_indices = match_boxes(
        col("variant.boxes"), sort_array("baseline.boxes"), [50], by_class=True
    )
    counts = (
        _join_shared_images(detections, run_pairs)
        .withColumn("taken", match_indices)
        .groupBy(*_PAIR_KEYS, "variant.source")
        .agg(
            *exprs(
                "count(*) AS n_images",
                *(f"sum(size({arm}.boxes)) AS {arm}_boxes" for arm in _ARMS),
                *(f"count_if(size({arm}.boxes) = 0) AS {arm}_silent" for arm in _ARMS),
                "sum(size(array_remove(taken[0], -1))) AS n_agreed",
            )
        )
        .selectExpr(
            "*", "try_divide(2 * n_agreed, baseline_boxes + variant_boxes) AS agreement"
        )
    )
    return _join_experiments(run_pairs, counts)
