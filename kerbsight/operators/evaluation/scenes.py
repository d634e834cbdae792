"""Group predictions into scenes: the boxes that one run detected in one image.

Non-maximum suppression, capping and matching all operate within a scene. A regular scene is packed into one row so
that these steps can be chained without a shuffle. A scene with more boxes than
:func:`kerbsight.limits.max_group_boxes` is *crowded*: it keeps one row per box, and each step handles it with an
equivalent distributed plan.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from kerbsight.functions.columns import exprs
from kerbsight.limits import max_group_boxes
from kerbsight.operators.evaluation.predictions import (
    LOG_BOX_STRUCT,
    KNOWN_CLASS_IDS,
    is_usable,
)
from kerbsight.operators.ordering import running_totals, repartition_by_keys
from kerbsight.operators.skew import CountedTable, find_hot_keys, salted_join
from kerbsight.storage import checkpoint

SCENE_KEYS = ("image_id", "run")


class GroupSizes(NamedTuple):
    """A log's total row count and its maximum row counts per scene, image and run."""

    total: int
    scene: int
    image: int
    run: int


@dataclass(frozen=True)
class Scenes:
    """All scenes in a prediction log, including those with no usable boxes.

    Attributes:
        keys: the columns that identify a scene or are constant within one.
        packed: one row per regular scene, with ``keys`` and ``boxes`` sorted by descending score.
            :meth:`with_truth` adds ``objects``.
        crowded: ``keys`` and ``box`` for each box of a crowded scene, plus one marker row per scene with a null
            ``box``; ``None`` if no scene is crowded.
        hot_images: the images with too many boxes across all runs for one task, or ``None``.
        largest_run: an upper bound on the box count and image count of any run.
        sizes: the ``count`` of log rows per ``image_id`` and ``run``.
        n_rows: the log's total row count.
    """

    keys: tuple[str, ...]
    packed: DataFrame
    crowded: DataFrame | None
    hot_images: CountedTable | None
    largest_run: int
    sizes: DataFrame
    n_rows: int

    def with_settings(self, add_columns: Callable[[DataFrame], DataFrame]) -> Scenes:
        """Add columns for downstream steps. If a scene expands to several rows, each becomes a separate scene."""
        packed = add_columns(self.packed)
        keys = tuple(
            name for name in packed.columns if name not in ("boxes", "objects")
        )
        crowded = None if self.crowded is None else add_columns(self.crowded)
        return replace(self, keys=keys, packed=packed, crowded=crowded)

    def join_by_image(
        self, df: DataFrame, lookup: DataFrame, how: str = "inner", salt: str = "run"
    ) -> DataFrame:
        """Join rows derived from these scenes to ``lookup`` on ``image_id``, salting hot images by ``salt``."""
        return salted_join(df, lookup, "image_id", how, self.hot_images, expr(salt))

    def with_truth(self, truth: DataFrame) -> Scenes:
        """Join the ground-truth objects to the packed scenes, unless already present.

        Matching calls this automatically. Calling it before suppression saves a shuffle, because Spark loses
        partitioning information once rows pass through Python.
        """
        if "objects" in self.packed.columns:
            return self
        return replace(self, packed=self.join_by_image(self.packed, truth, "left"))

    def with_boxes(
        self, packed: DataFrame, transform_crowded: Callable[[DataFrame], DataFrame]
    ) -> Scenes:
        """Return a copy with ``packed`` as the regular scenes and ``transform_crowded`` applied to crowded boxes."""
        if self.crowded is None:
            return replace(self, packed=packed)
        boxes = transform_crowded(self.crowded.filter("box IS NOT NULL"))
        markers = self.crowded.filter("box IS NULL").drop("box")
        return replace(
            self,
            packed=packed,
            crowded=checkpoint(boxes.unionByName(markers, allowMissingColumns=True)),
        )

    def boxes(self) -> DataFrame:
        """Return one row per box, with ``keys`` and the box's fields."""
        exploded = self.packed.selectExpr(*self.keys, "inline(boxes)")
        if self.crowded is None:
            return exploded
        return exploded.unionByName(
            self.crowded.filter("box IS NOT NULL").select(*self.keys, "box.*")
        )

    def run_sizes(self) -> DataFrame:
        """Return ``n_images`` and ``n_predictions`` per run."""
        counts = self.packed.selectExpr("run", "1 AS scenes", "size(boxes) AS boxes")
        if self.crowded is not None:
            counts = counts.union(
                self.crowded.selectExpr(
                    "run", "int(box IS NULL)", "int(box IS NOT NULL)"
                )
            )
        return counts.groupBy("run").agg(
            *exprs("sum(scenes) AS n_images", "sum(boxes) AS n_predictions")
        )


def group_sizes(scene_counts: DataFrame) -> GroupSizes:
    """Compute group size statistics from each scene's ``count``, for choosing plans that handle the log's skew."""
    groups = scene_counts.groupingSets([["run"], ["image_id"]], *SCENE_KEYS).agg(
        *exprs("sum(count) AS n", "max(count) AS most")
    )
    rows_per_image = "if(run IS NULL, n, 0)"
    rows_per_run = "if(image_id IS NULL, n, 0)"
    sizes = groups.selectExpr(
        f"sum({rows_per_run})",
        "max(most)",
        f"max({rows_per_image})",
        f"max({rows_per_run})",
    ).first()
    return GroupSizes(*(size or 0 for size in sizes))


def pack_boxes() -> Column:
    """Collect a bounded-size group's ``box`` structs into ``boxes``, deduplicated and sorted by descending score."""
    return expr(
        "sort_array(collect_set(if(box IS NULL, NULL, struct(-box.score, box)))).box AS boxes"
    )


def rank_boxes(
    boxes: DataFrame, keys: Sequence[str], largest_group: int | None = None
) -> DataFrame:
    """Add each ``box``'s 1-based rank as ``place``, by descending score and then ``pred_id``, in groups of any size."""
    order = [desc("box.score"), col("box.pred_id")]
    return running_totals(
        boxes, keys, order, {"place": "1"}, {"n_boxes": "1"}, largest_group
    )


def group_scenes(
    predictions: DataFrame,
    min_score: float = 0.0,
    class_ids: Collection[int] = KNOWN_CLASS_IDS,
    store_sizes: bool = False,
) -> Scenes:
    """Group usable predictions scoring at least ``min_score`` into scenes, dropping duplicate predictions.

    Set ``store_sizes`` to checkpoint the result's ``sizes`` so that reading it does not rescan the log.
    """
    keys = list(SCENE_KEYS)
    counts = predictions.groupBy(*keys).count()
    counts = checkpoint(counts) if store_sizes else counts
    sizes = group_sizes(counts)
    max_boxes = max_group_boxes(predictions.sparkSession)
    box_rows = predictions.selectExpr(
        *keys, f"if({is_usable(min_score, class_ids)}, {LOG_BOX_STRUCT}, NULL) AS box"
    )
    crowded = None
    if sizes.scene > max_boxes:
        crowded_keys = find_hot_keys(counts, keys, max_boxes, "count")
        crowded_boxes = (
            crowded_keys.join_to(box_rows, keys, "left_semi")
            .filter("box IS NOT NULL")
            .distinct()
        )
        crowded = checkpoint(
            crowded_boxes.unionByName(
                crowded_keys.rows.select(*keys), allowMissingColumns=True
            )
        )
        box_rows = crowded_keys.join_to(box_rows, keys, "left_anti")
    hot_images = (
        find_hot_keys(counts, ["image_id"], max_boxes, "count")
        if sizes.image > max_boxes
        else None
    )
    # The label join can reuse partitioning by image alone, but that is only safe when there are no hot images.
    repartitioned = repartition_by_keys(
        box_rows, ["image_id"] if hot_images is None else keys, sizes.total
    )
    packed = repartitioned.groupBy(*keys).agg(pack_boxes())
    return Scenes(
        tuple(keys), packed, crowded, hot_images, sizes.run, counts, sizes.total
    )
