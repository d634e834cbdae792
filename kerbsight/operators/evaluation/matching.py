"""Greedy one-to-one matching of predicted boxes to ground-truth objects.

Within a scene, boxes are processed by descending score. Each is assigned the unmatched object with the highest IoU
at or above the threshold, with ties broken by label file order. A run's ground truth covers every image for which it
has a log row, so images with no detections still count against its recall.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from kerbsight.classes import CLASS_IDS
from kerbsight.functions.geometry import Box, Overlap
from kerbsight.functions.overlaps import match_boxes
from kerbsight.operators.evaluation.predictions import BOX_FIELDS
from kerbsight.operators.evaluation.scenes import Scenes, pack_boxes, rank_boxes
from kerbsight.operators.extraction.labels import CORNERS, objects_by_image
from kerbsight.operators.skew import CountedTable
from kerbsight.storage import Store, checkpoint

# The ten IoU thresholds, in percent, over which mAP50-95 is averaged (Lin et al., 2014).
IOU_PCTS = tuple(range(50, 100, 5))

TRUTH_FIELDS = ("class_id", *CORNERS)
BOX_OBJECT_OVERLAP = Overlap(Box.sized("box"), Box.cornered("object"))


@dataclass(frozen=True)
class Matches:
    """The result of matching scenes to ground truth.

    Attributes:
        source: the input scenes.
        scenes: the scene keys, ``boxes``, ``objects`` and ``taken``, where ``taken[t][b]`` is the ``object_idx``
            matched to box ``b`` at ``iou_pcts[t]``, or -1. Boxes pruned from a crowded scene as unmatchable get
            separate rows, with ``is_spill`` set and empty ``objects``. ``image_objects`` is populated on all rows.
        iou_pcts: the IoU thresholds, in percent.
    """

    source: Scenes
    scenes: DataFrame
    iou_pcts: tuple[int, ...]

    @property
    def largest_run(self) -> int:
        return self.source.largest_run

    @property
    def n_rows(self) -> int:
        return self.source.n_rows

    def stored(self, store: Store = checkpoint) -> Matches:
        """Materialise the matches. The result's ``source`` also reads the stored rows instead of the log."""
        scenes = store(self.scenes)
        packed = scenes.filter("NOT is_crowded").selectExpr(
            *self.source.keys, "boxes", "image_objects AS objects"
        )
        return replace(self, source=replace(self.source, packed=packed), scenes=scenes)

    def boxes(self) -> DataFrame:
        """Return one row per ``box``, with its array index ``slot`` and matched ``object`` at the first threshold."""
        exploded = self.scenes.selectExpr("*", "posexplode(boxes) AS (slot, box)")
        return exploded.withColumn("object", expr("get(objects, taken[0][slot])"))

    def objects(self) -> DataFrame:
        """Return one row per scene and ``object``, with its matched ``box`` at the first threshold."""
        exploded = self.scenes.selectExpr(
            "*", "posexplode(objects) AS (object_idx, object)"
        )
        return exploded.withColumn(
            "box", expr("get(boxes, int(array_position(taken[0], object_idx)) - 1)")
        )

    def boxes_and_objects(self) -> DataFrame:
        """Return one row per ``box`` and one per ``object``, with the other column null, to count both in one pass."""
        slots = self.scenes.selectExpr(
            "*", "posexplode(array_repeat(0, size(boxes) + size(objects))) AS (slot, _)"
        )
        return slots.selectExpr(
            "*", "get(boxes, slot) AS box", "get(objects, slot - size(boxes)) AS object"
        )

    def tallies(self) -> DataFrame:
        """Return additive counts by ``class_id`` and ``score``.

        ``n`` counts boxes, ``tp_<pct>`` true positives and ``n_truth`` ground-truth objects. Objects get an infinite
        score so that they come first in a running total by descending score. This makes the ground-truth count
        available at every point of a curve without a join.
        """
        return self.boxes_and_objects().selectExpr(
            *self.source.keys,
            "coalesce(box.class_id, object.class_id) AS class_id",
            "coalesce(box.score, double('inf')) AS score",
            "int(box IS NULL) AS n_truth",
            "int(box IS NOT NULL) AS n",
            *(
                f"if(get(taken[{index}], slot) >= 0, 1, 0) AS tp_{pct}"
                for index, pct in enumerate(self.iou_pcts)
            ),
        )

    def scene_counts(self) -> DataFrame:
        """Return additive ``n_images``, ``n_truth``, ``tp`` and ``fp`` over all classes at the first threshold."""
        with_tp = self.scenes.withColumn("tp", expr("size(array_remove(taken[0], -1))"))
        return with_tp.selectExpr(
            *self.source.keys,
            "int(NOT is_spill) AS n_images",
            "size(objects) AS n_truth",
            "tp",
            "size(boxes) - tp AS fp",
        )


def ground_truth(
    label_files: DataFrame,
    predictions: DataFrame | None = None,
    extra_fields: Sequence[str] = (),
    class_ids: Mapping[str, int] = CLASS_IDS,
) -> DataFrame:
    """Return each image's ground-truth ``objects``, with class, corners and the label fields in ``extra_fields``.

    Detectors usually score a small part of a corpus. Pass the prediction log, or the ``sizes`` of its
    :class:`Scenes`, as ``predictions`` to parse labels for those images only.
    """
    return objects_by_image(
        label_files, (*TRUTH_FIELDS, *extra_fields), predictions, class_ids
    )


def match_scenes(
    scenes: Scenes,
    truth: DataFrame,
    iou_pcts: Sequence[int] = (50,),
    by_class: bool = True,
) -> Matches:
    """Match each scene's boxes to its image's ground-truth objects, independently at each IoU threshold."""
    scene_rows = scenes.with_truth(truth).packed.selectExpr(
        "*", "false AS is_spill", "false AS is_crowded"
    )
    if scenes.crowded is not None:
        hot_truth = checkpoint(
            scenes.hot_images.join_to(truth, ["image_id"], "left_semi")
        )
        pruned = _prune_crowded_scenes(
            scenes, hot_truth, iou_pcts, by_class
        ).withColumn("is_crowded", lit(True))
        scene_rows = scene_rows.unionByName(
            scenes.join_by_image(
                pruned, hot_truth, "left", salt="get(boxes, 0).pred_id"
            )
        )
    match_inputs = scene_rows.selectExpr(
        *scenes.keys,
        "is_spill",
        "is_crowded",
        "boxes",
        "coalesce(if(is_spill, NULL, objects), array()) AS objects",
        "objects AS image_objects",
    )
    matched = match_inputs.withColumn(
        "taken", match_boxes("boxes", "objects", iou_pcts, by_class)
    )
    return Matches(scenes, matched, tuple(iou_pcts))


def _prune_crowded_scenes(
    scenes: Scenes, truth: DataFrame, iou_pcts: Sequence[int], by_class: bool
) -> DataFrame:
    """Pack each crowded scene's match candidates into one row and emit the other boxes as false-positive rows.

    While an object is unmatched, every box that meets the IoU threshold with it is matched to some object. In an
    image with ``n`` objects, each object is therefore matched after at most ``n`` such boxes. Only the top ``n`` boxes
    per object and threshold matter, so the label file bounds the candidate count regardless of the number of boxes.
    """
    keys = list(scenes.keys)
    objects = truth.selectExpr(
        "image_id",
        "size(objects) AS n_objects",
        "posexplode(objects) AS (object_idx, object)",
    )
    same_class = "box.class_id = object.class_id" if by_class else "true"
    n_thresholds_met = " + ".join(
        f"int(100 * intersection >= {pct} * united)" for pct in iou_pcts
    )
    overlapping_pairs = (
        scenes.join_by_image(scenes.crowded, objects, salt="box.pred_id")
        .filter(
            f"box IS NOT NULL AND {same_class} AND {BOX_OBJECT_OVERLAP.reaches(min(iou_pcts))}"
        )
        .selectExpr(
            "*",
            f"{BOX_OBJECT_OVERLAP.intersection} AS intersection",
            f"{BOX_OBJECT_OVERLAP.union} AS united",
        )
        .selectExpr(
            *keys, "box", "object_idx", "n_objects", f"{n_thresholds_met} AS level"
        )
    )
    candidates = CountedTable.of(
        rank_boxes(overlapping_pairs, [*keys, "object_idx", "level"])
        .filter("place <= n_objects")
        .select(*keys, "box")
    )
    markers = scenes.crowded.filter("box IS NULL")
    packed = (
        candidates.rows.unionByName(markers)
        .groupBy(*keys)
        .agg(pack_boxes(), lit(False).alias("is_spill"))
    )
    false_positives = candidates.join_to(
        scenes.crowded.filter("box IS NOT NULL"), [*keys, "box"], "left_anti"
    )
    return packed.unionByName(
        false_positives.selectExpr(*keys, "array(box) AS boxes", "true AS is_spill")
    )


def match_detections(matches: Matches) -> DataFrame:
    """Return one row per box and IoU threshold, with the matched object, if any."""
    stack_args = ", ".join(
        f"{pct}, nullif(taken[{index}][slot], -1)"
        for index, pct in enumerate(matches.iou_pcts)
    )
    stacked = matches.boxes().selectExpr(
        "*", f"stack({len(matches.iou_pcts)}, {stack_args}) AS (iou_pct, object_idx)"
    )
    return stacked.selectExpr(
        "box.pred_id",
        "iou_pct",
        "run",
        "image_id",
        "box.class_id",
        "box.score",
        "object_idx",
        "object_idx IS NOT NULL AS is_true",
    )


def iou_pairs(scenes: Scenes, truth: DataFrame, min_iou_pct: int = 10) -> DataFrame:
    """Return each image's box-object pairs with an IoU of at least ``min_iou_pct`` percent, regardless of class.

    The IoU predicate is part of the join, so no other pairs are emitted. Each box is compared only with the objects
    of one label file.
    """
    boxes = scenes.boxes().select("run", "image_id", struct(*BOX_FIELDS).alias("box"))
    objects = truth.selectExpr(
        "image_id", "posexplode(objects) AS (object_idx, object)"
    )
    return (
        scenes.join_by_image(boxes, objects, salt="box.pred_id")
        .filter(BOX_OBJECT_OVERLAP.reaches(min_iou_pct))
        .selectExpr(
            "box.pred_id",
            "object_idx",
            "run",
            "image_id",
            "box.class_id",
            "object.class_id AS true_class_id",
            f"{BOX_OBJECT_OVERLAP.iou} AS iou",
        )
    )
