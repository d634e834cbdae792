"""Confidence intervals for mAP, using the Poisson bootstrap over images (Chamandy et al., 2012).

An image's weight in a resample is derived from a hash of its id, so all tasks compute the same weights without a
shuffle and reruns are deterministic. Boxes are matched and ranked once; only the cumulative sums are recomputed per
resample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    inline_outer,
    lead,
    posexplode_outer,
    struct,
)

from kerbsight.functions.columns import exprs
from kerbsight.functions.lists import field_values, list_lengths, build_list_array
from kerbsight.limits import max_group_boxes
from kerbsight.operators.evaluation.curves import RUN_CLASS_KEYS
from kerbsight.operators.evaluation.matching import Matches
from kerbsight.operators.evaluation.precision import RECALL_LEVELS, with_level_areas
from kerbsight.operators.ordering import repartition_small_groups, running_totals
from kerbsight.storage import checkpoint

_COUNT_COLUMNS = ("n_truth", "n", "tp")
_TOTALS_TYPE = "ARRAY<STRUCT<n_truth: BIGINT, n: BIGINT, tp: BIGINT>>"
_LEVELS_TYPE = "ARRAY<STRUCT<resample: BIGINT, level: BIGINT, precision: DOUBLE>>"


def _poisson_weights(image_keys: np.ndarray, n_resamples: int) -> np.ndarray:
    """Generate Poisson(1) weights per image and resample with SplitMix64. Resample 0 is the original data."""
    keys, key_indices = np.unique(image_keys, return_inverse=True)
    state = keys.view(np.uint64)[:, None] + np.arange(
        n_resamples + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    draws = (state >> np.uint64(32)).astype(np.uint32)
    weights = np.zeros(draws.shape, np.int8)
    for cumulative_prob in np.cumsum(
        [1 / (math.e * math.factorial(k)) for k in range(12)]
    ):
        weights += draws >= np.uint32(cumulative_prob * 2**32)
    weights[:, 0] = 1
    return weights[key_indices]


def _iter_blocks(lists: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    columns = {
        name: field_values(lists, name)
        for name in ("score", "image_key", *_COUNT_COLUMNS)
    }
    ends = np.cumsum(list_lengths(lists))
    for start, end in zip(ends - list_lengths(lists), ends, strict=True):
        yield {name: values[start:end] for name, values in columns.items()}


def _to_list_array(tables: list[dict[str, np.ndarray]]) -> pa.Array:
    names = list(tables[0])
    items = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([t[name] for t in tables])) for name in names], names
    )
    return build_list_array(items, np.array([len(table[names[0]]) for table in tables]))


def _best_precisions(
    block: dict, offsets: dict, next_score: float | None, n_resamples: int
) -> np.ndarray:
    """Return a block's maximum precision per resample and recall level, or -1 for levels it does not reach."""
    weights = _poisson_weights(block["image_key"], n_resamples)
    scores = block["score"]
    is_truth = block["n_truth"] > 0
    n_truth = offsets["n_truth"] + block["n_truth"][is_truth] @ weights[is_truth]
    precisions = np.full((n_resamples + 1, RECALL_LEVELS), -1.0)
    precisions[:, 0] = 0
    ends = np.flatnonzero(
        scores != np.append(scores[1:], np.nan if next_score is None else next_score)
    )
    ends = ends[np.diff(np.cumsum(block["tp"])[ends], prepend=-1) > 0]
    if len(ends):
        starts = np.append(0, ends[:-1] + 1)
        prefix = slice(ends[-1] + 1)
        n_predictions, tp = (
            offsets[name]
            + np.add.reduceat(
                weights[prefix] * block[name][prefix, None], starts
            ).cumsum(axis=0)
            for name in ("n", "tp")
        )
        flat_indices = np.arange(
            n_resamples + 1
        ) * RECALL_LEVELS + 100 * tp // np.maximum(n_truth, 1)
        np.maximum.at(
            precisions.reshape(-1),
            flat_indices.ravel(),
            (tp / np.maximum(n_predictions, 1)).ravel(),
        )
    precisions[n_truth == 0] = -1
    return precisions


def _with_recall_levels(blocks: DataFrame, n_resamples: int) -> DataFrame:
    """Return the maximum precision at each recall level reached, per block and resample.

    A block that contains an entire curve emits a flat curve of equal area, which takes one row instead of a hundred.
    """

    def compute_levels(
        lists: pa.Array, totals_before: pa.Array, next_scores: pa.Array
    ) -> pa.Array:
        tables = []
        for block, totals, next_score in zip(
            _iter_blocks(lists), totals_before, next_scores.to_pylist(), strict=True
        ):
            offsets = {
                name: totals.values.field(name).to_numpy() if totals.is_valid else 0
                for name in _COUNT_COLUMNS
            }
            precisions = _best_precisions(block, offsets, next_score, n_resamples)
            if not totals.is_valid:
                area = np.maximum.accumulate(
                    precisions.clip(min=0)[:, ::-1], axis=1
                ).mean(axis=1)
                precisions[:, -1], precisions[:, :-1] = (
                    np.where(precisions[:, 0] < 0, -1, area),
                    -1,
                )
            resample, level = np.nonzero(precisions >= 0)
            tables.append(
                {
                    "resample": resample,
                    "level": level,
                    "precision": precisions[resample, level],
                }
            )
        return _to_list_array(tables)

    levels_expr = arrow_udf(compute_levels, _LEVELS_TYPE)(
        "points", "totals_before", "next_score"
    )
    return blocks.select(*RUN_CLASS_KEYS, inline_outer(levels_expr)).filter(
        "level IS NOT NULL"
    )


def _with_offsets(blocks: DataFrame, n_resamples: int) -> DataFrame:
    """Add the weighted totals of preceding blocks and the next block's first score to each block of a split curve."""

    def compute_totals(lists: pa.Array) -> pa.Array:
        weighted = (
            (block, _poisson_weights(block["image_key"], n_resamples))
            for block in _iter_blocks(lists)
        )
        return _to_list_array(
            [
                {name: np.einsum("i,ij", block[name], w) for name in _COUNT_COLUMNS}
                for block, w in weighted
            ]
        )

    block_totals = blocks.filter("is_part").select(
        *RUN_CLASS_KEYS,
        "block",
        expr("points[0].score AS first_score"),
        posexplode_outer(arrow_udf(compute_totals, _TOTALS_TYPE)("points")).alias(
            "resample", "totals"
        ),
    )
    window = Window.partitionBy(*RUN_CLASS_KEYS, "resample").orderBy("block")
    prefix_sums = [
        (F.sum(f"totals.{name}").over(window) - col(f"totals.{name}")).alias(name)
        for name in _COUNT_COLUMNS
    ]
    offsets = (
        block_totals.withColumns(
            {
                "before": struct(*prefix_sums),
                "next_score": lead("first_score").over(window),
            }
        )
        .groupBy(*RUN_CLASS_KEYS, "block", "next_score")
        .agg(
            expr(
                "sort_array(collect_list(struct(resample, before))).before AS totals_before"
            )
        )
    )
    return blocks.join(offsets, [*RUN_CLASS_KEYS, "block"], "left")


def resampled_map(
    matches: Matches, n_resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Compute ``map`` at the first IoU threshold for each ``run`` and ``resample`` that has ground truth.

    Resample 0 is the exact value on the original data.
    """
    block_size = max_group_boxes(matches.scenes.sparkSession)
    count_exprs = exprs(
        "sum(n_truth) AS n_truth", "sum(n) AS n", f"sum(tp_{matches.iou_pcts[0]}) AS tp"
    )
    max_group_size = 2 * matches.largest_run
    points = (
        repartition_small_groups(matches.tallies(), RUN_CLASS_KEYS, max_group_size)
        .groupBy(*RUN_CLASS_KEYS, "image_id", "score")
        .agg(*count_exprs)
    )
    point_struct = f"struct(score, xxhash64({int(seed)}L, image_id) AS image_key, {', '.join(_COUNT_COLUMNS)})"
    points_expr = expr(f"sort_array(collect_list({point_struct}), false) AS points")
    if matches.largest_run <= block_size:
        blocks = points.groupBy(*RUN_CLASS_KEYS).agg(points_expr)
        blocks = blocks.selectExpr(
            "*",
            f"CAST(NULL AS {_TOTALS_TYPE}) AS totals_before",
            "double(NULL) AS next_score",
        )
    else:
        order = [desc("score"), "image_id"]
        ranked = running_totals(
            points, RUN_CLASS_KEYS, order, {"place": "1"}, {"size": "1"}, max_group_size
        )
        block_keys = exprs(
            f"(place - 1) DIV {block_size} AS block", f"size > {block_size} AS is_part"
        )
        blocks = _with_offsets(
            checkpoint(ranked.groupBy(*RUN_CLASS_KEYS, *block_keys).agg(points_expr)),
            n_resamples,
        )
    curve_keys = [*RUN_CLASS_KEYS, "resample"]
    levels = (
        _with_recall_levels(blocks, n_resamples)
        .groupBy(*curve_keys, "level")
        .agg(F.max("precision").alias("precision"))
    )
    class_ap = (
        with_level_areas(levels, curve_keys)
        .groupBy(*curve_keys)
        .agg(expr(f"sum(area) / {RECALL_LEVELS} AS ap"))
    )
    # Sum in sorted order so the floating-point mean does not depend on row order.
    mean_expr = "aggregate(sort_array(collect_list(ap)), 0D, (total, ap) -> total + ap) / count(*)"
    return class_ap.groupBy("run", "resample").agg(
        expr(f"least({mean_expr}, 1D) AS map")
    )


def map_confidence_intervals(
    matches: Matches, n_resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Return each run's exact mAP50 and its 95% percentile bootstrap confidence interval."""
    intervals = (
        resampled_map(matches, n_resamples, seed)
        .groupBy("run")
        .agg(
            expr("max(map) FILTER (WHERE resample = 0) AS map50"),
            expr(
                "percentile(map, array(0.025D, 0.975D)) FILTER (WHERE resample > 0) AS ends"
            ),
        )
    )
    return intervals.join(matches.source.run_sizes(), "run").selectExpr(
        "run", "n_images", "map50", "ends[0] AS ci_low", "ends[1] AS ci_high"
    )
