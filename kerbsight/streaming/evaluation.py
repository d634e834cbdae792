"""Incrementally compute precision and recall for each run from a stream of predictions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from kerbsight.functions.columns import exprs, eval_once
from kerbsight.operators.evaluation.curves import RUN_CLASS_KEYS
from kerbsight.operators.evaluation.matching import BOX_OBJECT_OVERLAP, ground_truth
from kerbsight.operators.evaluation.predictions import (
    LOG_BOX_STRUCT,
    CONFIDENT_SCORE,
    is_usable,
)
from kerbsight.operators.skew import CountedTable
from kerbsight.storage import FileClient, checkpoint, join_path, qualify_uri
from kerbsight.streaming.runner import TableMaintainer

# A predicted box as [negated score, ``pred_id``, candidate object indices by descending IoU]. Sorts best score first.
Claim = list

_COUNT_COLUMNS = ("tp", "fp", "fn")
_DELTAS_SCHEMA = "run STRING, class_id INT, tp BIGINT, fp BIGINT, fn BIGINT"
_SHARDS_FILE = "state_shards"
_MIN_SHARDS = 256
_IMAGES_PER_SHARD = 256
# Prefilter: most objects lie entirely to one side of a box, which is much cheaper to check than IoU.
_OVERLAPS_HORIZONTALLY = "box.bbox_left < object.bbox_right AND object.bbox_left < box.bbox_left + box.bbox_width"
_MATCH_CANDIDATE = f"""if(box.class_id = object.class_id AND {_OVERLAPS_HORIZONTALLY} AND {BOX_OBJECT_OVERLAP.reaches(50)},
               struct(-{BOX_OBJECT_OVERLAP.iou} AS place, object_idx AS object_idx), NULL)"""
_RANKED_CANDIDATES = f"sort_array(array_compact(transform(objects, (object, object_idx) -> {_MATCH_CANDIDATE}))).object_idx"


def _parse_integers(text: str) -> list[int]:
    return list(map(int, text.split()))


def _assign_objects(boxes: Iterable[Claim]) -> dict[int, Claim]:
    matches: dict[int, Claim] = {}
    for box in sorted(boxes):
        if (
            object_idx := next(
                (candidate for candidate in box[2] if candidate not in matches), None
            )
        ) is not None:
            matches[object_idx] = box
    return matches


def _rematch(
    shard: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Rematch the new and previously matched boxes of each (run, image) pair and yield the TP/FP/FN deltas."""
    match_state = (
        {(run, image): pairs for run, image, pairs in json.loads(state.get[0])}
        if state.exists
        else {}
    )
    box_counts = Counter()
    tp_deltas = Counter()
    object_counts = Counter()
    for batch in batches:
        boxes_by_image = defaultdict(list)
        classes_by_image = {}
        columns = (
            "run",
            "image_id",
            "class_id",
            "score",
            "pred_id",
            "wishes",
            "classes",
        )
        for run, image, class_id, score, pred_id, candidates, classes in zip(
            *(batch[col].tolist() for col in columns)
        ):
            if (image_key := (run, image)) not in match_state:
                match_state[image_key] = []
                for object_class in _parse_integers(classes):
                    object_counts[run, object_class] += 1
            if class_id >= 0:
                box_counts[run, class_id] += 1
            if candidates:
                boxes_by_image[image_key].append(
                    [-score, pred_id, _parse_integers(candidates)]
                )
                classes_by_image[image_key] = classes
        for image_key, new_boxes in boxes_by_image.items():
            previous_matches = dict(match_state[image_key])
            classes = _parse_integers(classes_by_image[image_key])
            matches = _assign_objects([*previous_matches.values(), *new_boxes])
            match_state[image_key] = list(matches.items())
            for object_idx in matches.keys() - previous_matches.keys():
                tp_deltas[image_key[0], classes[object_idx]] += 1
    state.update(
        (
            json.dumps(
                [(*key, pairs) for key, pairs in match_state.items()],
                separators=(",", ":"),
            ),
        )
    )

    deltas = [
        (
            *key,
            tp_deltas[key],
            box_counts[key] - tp_deltas[key],
            object_counts[key] - tp_deltas[key],
        )
        for key in box_counts | object_counts
    ]
    if deltas:
        yield pd.DataFrame(deltas, columns=[*RUN_CLASS_KEYS, *_COUNT_COLUMNS])


class LiveEvaluation(TableMaintainer):
    """Maintains TP, FP and FN counts per run and class at IoU 0.5 for boxes that meet the confidence threshold.

    A later, higher-scoring box can displace an earlier match, but an unmatched box can never become matched. The state
    for each (run, image) pair therefore stores only its matched boxes. Passing a group to pandas costs far more than
    matching an image, so pairs are hashed into shards with one state row each. A micro-batch reads state only for the
    shards it contains.
    """

    SCHEMA = "run STRING, class_id INT, tp BIGINT, fp BIGINT, fn BIGINT, precision DOUBLE, recall DOUBLE"
    KEYS = RUN_CLASS_KEYS

    def start(
        self,
        predictions: DataFrame,
        label_files: DataFrame,
        interval: str | None = None,
        min_score: float = CONFIDENT_SCORE,
        n_shards: int | None = None,
    ) -> StreamingQuery:
        """Start the query. ``label_files`` is a static DataFrame and is parsed once.

        By default, ``n_shards`` scales with its size. Increase it if far more images are scored than labelled, to keep
        each shard to a few thousand (run, image) pairs at most. The shard count cannot change after the first start.
        """
        deduplicated = predictions.dropDuplicates(["pred_id"]).selectExpr(
            "run",
            "image_id",
            "pred_id",
            f"{eval_once(f'if({is_usable(min_score)}, {LOG_BOX_STRUCT}, NULL)')} AS box",
        )
        classes_expr = "array_join(objects.class_id, ' ') AS classes"
        labels = CountedTable.of(
            ground_truth(label_files).selectExpr("*", classes_expr)
        )
        n_shards = self._fixed_shards(
            n_shards or max(_MIN_SHARDS, labels.size // _IMAGES_PER_SHARD)
        )
        # Serialize lists as strings, because pandas would otherwise allocate an array for every row.
        boxes = labels.join_to(deduplicated, ["image_id"], "left").selectExpr(
            f"pmod(xxhash64(run, image_id), {n_shards}) AS shard",
            "run",
            "image_id",
            "coalesce(box.class_id, -1) AS class_id",
            "box.score",
            "pred_id",
            f"if(box IS NULL, NULL, array_join({_RANKED_CANDIDATES}, ' ')) AS wishes",
            "coalesce(classes, '') AS classes",
        )
        deltas = boxes.groupBy("shard").applyInPandasWithState(
            _rematch, _DELTAS_SCHEMA, "scenes STRING", "update", "NoTimeout"
        )
        return self._start(deltas, self._add_up, interval)

    def _fixed_shards(self, requested_shards: int) -> int:
        """Return the shard count persisted at first start. Changing it would separate images from their state."""
        client = FileClient()
        folder = qualify_uri(self.spark, self.output)
        if not client.exists(location := join_path(folder, _SHARDS_FILE)):
            client.make_folder(folder)
            client.write(location, str(requested_shards).encode())
        return int(client.read(location))

    def _add_up(self, deltas: DataFrame, batch_id: int) -> None:
        sums = exprs(*(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS))
        deltas = checkpoint(deltas.groupBy(*RUN_CLASS_KEYS).agg(*sums))
        existing = self.table.read(only=deltas.select(*RUN_CLASS_KEYS)).select(
            *deltas.columns
        )
        metrics = {
            "precision": expr("try_divide(tp, tp + fp)"),
            "recall": expr("try_divide(tp, tp + fn)"),
        }
        self.table.upsert(
            deltas.union(existing)
            .groupBy(*RUN_CLASS_KEYS)
            .agg(*sums)
            .withColumns(metrics),
            batch_id,
        )
