"""Calibrate scores into true-positive probabilities with isotonic regression, per run and class."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    inline_outer,
    sort_array,
    struct,
)

from kerbsight.functions.columns import exprs
from kerbsight.functions.lists import field_values, build_list_array, parent_indices
from kerbsight.limits import max_group_boxes
from kerbsight.operators.evaluation.curves import RUN_CLASS_KEYS
from kerbsight.operators.evaluation.matching import Matches
from kerbsight.operators.ordering import repartition_small_groups, running_totals
from kerbsight.storage import checkpoint, scratch_tables

_STEP_FIELDS = ("min_score", "max_score", "n_predictions", "n_true")
_STEPS_TYPE = "ARRAY<STRUCT<min_score: DOUBLE, max_score: DOUBLE, n_predictions: BIGINT, n_true: BIGINT>>"


class _Step(NamedTuple):
    row: int
    low: float
    high: float
    n: int
    n_true: int


def _pool_adjacent_violators(lists: pa.Array) -> pa.Array:
    """Merge adjacent steps in each list until precision is strictly increasing. Uses a stack to run in linear time."""
    rows, stack = parent_indices(lists), []
    for row, low, high, n, n_true in zip(
        rows.tolist(), *(field_values(lists, name).tolist() for name in _STEP_FIELDS)
    ):
        while (
            stack
            and stack[-1].row == row
            and n_true * stack[-1].n <= stack[-1].n_true * n
        ):
            prev_step = stack.pop()
            low = prev_step.low
            n = prev_step.n + n
            n_true = prev_step.n_true + n_true
        stack.append(_Step(row, low, high, n, n_true))
    steps = pa.array([step[1:] for step in stack], lists.type.value_type)
    return build_list_array(
        steps,
        np.bincount(np.array([step.row for step in stack], int), minlength=len(lists)),
    )


def _pool_steps(steps: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = steps.groupBy(*RUN_CLASS_KEYS, *exprs(*extra_keys)).agg(
        sort_array(collect_list(struct(*_STEP_FIELDS))).alias("steps")
    )
    return grouped.select(
        *RUN_CLASS_KEYS,
        inline_outer(arrow_udf(_pool_adjacent_violators, _STEPS_TYPE)("steps")),
    )


def _pool_in_ranges(
    steps: DataFrame, max_group_size: int, range_size: int
) -> DataFrame:
    """Pool large classes in ranges, so no task holds more than ``range_size`` steps.

    Pooling adjacent violators gives the same fit in any order. Range boundaries shift by half a range on alternate
    passes, so two consecutive passes compare all adjacent steps. The fit has converged when neither merges anything.
    """
    step_counts = []
    with scratch_tables(steps.sparkSession, "calibration") as materialise:
        while max_group_size > range_size and not (
            len(step_counts) > 2 and step_counts[-1] == step_counts[-3]
        ):
            ranked = running_totals(
                steps,
                RUN_CLASS_KEYS,
                ["min_score"],
                {"place": "1"},
                largest_group=max_group_size,
            )
            steps = materialise(
                _pool_steps(
                    ranked,
                    f"(place - 1 + {len(step_counts) % 2 * (range_size // 2)}) DIV {range_size}",
                )
            )
            max_group_size, n_steps = (
                steps.groupBy(*RUN_CLASS_KEYS)
                .count()
                .agg(F.max("count"), F.sum("count"))
                .fillna(0)
                .first()
            )
            step_counts.append(n_steps)
        return checkpoint(steps if max_group_size > range_size else _pool_steps(steps))


def score_calibration(matches: Matches) -> DataFrame:
    """Fit an isotonic regression of match outcome on score and return its steps with their ``probability``."""
    limit = max(max_group_boxes(matches.scenes.sparkSession), 2)
    boxes = matches.boxes().selectExpr(
        "run",
        "box.class_id",
        "box.score AS min_score",
        "taken[0][slot] >= 0 AS is_true",
    )
    steps = (
        repartition_small_groups(boxes, RUN_CLASS_KEYS, matches.largest_run)
        .groupBy(*RUN_CLASS_KEYS, "min_score")
        .agg(
            *exprs(
                "count(*) AS n_predictions",
                "count_if(is_true) AS n_true",
                "min_score AS max_score",
            )
        )
    )
    pooled = (
        _pool_steps(steps)
        if matches.largest_run <= limit
        else _pool_in_ranges(steps, matches.largest_run, limit)
    )
    return pooled.selectExpr("*", "n_true / n_predictions AS probability")
