"""Tests for box suppression, matching and detection metrics against hand-computed and brute-force results."""

import random
import re
from collections import defaultdict
from contextlib import nullcontext
from dataclasses import replace

import numpy as np
import pytest

from kerbsight.classes import CLASS_IDS
from kerbsight.operators.evaluation import (
    bootstrap,
    calibration,
    consensus,
    coverage,
    curves,
    summaries,
)
from kerbsight.operators.evaluation.matching import (
    IOU_PCTS,
    ground_truth,
    match_scenes,
    match_detections,
)
from kerbsight.operators.evaluation.scenes import group_scenes
from kerbsight.plans.evaluation import queries
from tests import brute_force
from tests.builders import at, make_dataframe, label, prediction
from tests.support import assert_same_table, rows, override_skew_thresholds

CLASS_NAMES = list(CLASS_IDS)
TWO_CARS = {"a": [(0, (0, 0, 10, 10)), (0, (20, 0, 10, 10))]}
THREE_PREDICTIONS = [
    prediction(1, (0, 0, 10, 10), 0.9),
    prediction(2, (1, 0, 10, 10), 0.8),
    prediction(3, (20, 0, 9, 8), 0.7),
]
parametrize_plans = pytest.mark.parametrize(
    "is_hot", [False, True], ids=["packed", "distributed"]
)


def label_files(spark, truth: dict[str, list[tuple]]):
    def format_labels(objects) -> str:
        return "".join(
            label(CLASS_NAMES[class_id], (x, y, x + w, y + h))
            for class_id, (x, y, w, h) in objects
        )

    return make_dataframe(
        spark,
        "label_files",
        [
            (f"{image}.txt", at(), format_labels(objects))
            for image, objects in truth.items()
        ],
    )


def match_predictions(spark, predictions, truth, iou_pcts=(50,), by_class=True):
    return match_scenes(
        group_scenes(make_dataframe(spark, "predictions", predictions)),
        ground_truth(label_files(spark, truth)),
        iou_pcts,
        by_class,
    )


def get_min_ranking_partitions(scores_df, capsys) -> int:
    """Return the smallest explicit partition count among the plan's shuffles by run and class, or 0 if none exist."""
    scores_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(run#\d+, class_id.* (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    return min(map(int, partition_counts), default=0)


def generate_crowded_scenes(
    seed: int, n_images: int, n_objects: int, n_boxes: int
) -> tuple[list[tuple], dict[str, list[tuple]]]:
    """Generate overlapping ground-truth objects and nearby predictions with integer pixel coordinates.

    The data is skewed: the first image has over a third of the predictions.
    """
    rng = random.Random(seed)

    def generate_box() -> tuple:
        return (
            rng.randint(-20, 90),
            rng.randint(0, 20),
            rng.randint(6, 40),
            rng.randint(6, 40),
        )

    truth = {
        f"i{n}": [(rng.randrange(2), generate_box()) for _ in range(n_objects)]
        for n in range(n_images)
    }
    predictions = []
    for pred_id in rng.sample(range(-n_boxes, 10 * n_boxes), n_boxes):
        image = "i0" if rng.random() < 0.35 else rng.choice(list(truth))
        class_id, box = rng.choice([*truth[image], (rng.randrange(3), generate_box())])
        max_jitter = rng.choice([0, 1, 2, 7])
        jittered = [value + rng.randint(-max_jitter, max_jitter) for value in box]
        predictions.append(
            prediction(
                pred_id,
                jittered,
                rng.choice([0.5, rng.randrange(101) / 100]),
                class_id,
                rng.choice("rs"),
                image,
            )
        )
    return predictions + predictions[::9], truth


@parametrize_plans
@pytest.mark.parametrize("by_class", [True, False])
def test_matching_equals_brute_force(spark, is_hot, by_class):
    predictions, truth = generate_crowded_scenes(5, 10, 14, 2500)
    truth["i0"] += truth["i0"][:3]
    with (
        override_skew_thresholds(spark, boxes=100, broadcast_rows=0)
        if is_hot
        else nullcontext()
    ):
        outcomes = rows(
            match_detections(
                match_predictions(spark, predictions, truth, IOU_PCTS, by_class)
            ),
            "iou_pct",
            "pred_id",
            "object_idx",
        )
    boxes = brute_force.dedupe_and_sort_by_score(predictions)
    assert outcomes == [
        (pct, *match)
        for pct in IOU_PCTS
        for match in sorted(
            brute_force.match_boxes(boxes, truth, pct, by_class).items()
        )
    ]


@parametrize_plans
def test_consensus_equals_brute_force(spark, is_hot):
    rng = random.Random(8)
    predictions, _ = generate_crowded_scenes(8, 6, 6, 500)
    for i in range(1400):
        if i % 5 == 0:
            size = (2 ** rng.uniform(2, 6), 2 ** rng.uniform(3, 5))
            base_box = (rng.uniform(-100, 100), rng.uniform(0, 40), *size)
        jittered = [
            value + rng.uniform(-0.04, 0.04) * side
            for value, side in zip(base_box, size * 2, strict=True)
        ]
        predictions.append(prediction(10_000 + i, jittered, 0.5, image_id="piles"))
    with override_skew_thresholds(spark, boxes=100) if is_hot else nullcontext():
        groups = rows(
            consensus.consensus_boxes(
                make_dataframe(spark, "predictions", predictions), 0.0
            ),
            "first_pred_id",
            "n_boxes",
        )
    assert dict(groups) == brute_force.components(
        brute_force.dedupe_and_sort_by_score(predictions)
    )


@pytest.mark.parametrize("steps_per_task", [None, 10, 4])
def test_calibration_equals_brute_force(spark, steps_per_task):
    predictions, truth = generate_crowded_scenes(2, 80, 4, 900)
    boxes = brute_force.dedupe_and_sort_by_score(predictions)
    matches = brute_force.match_boxes(boxes, truth, 50)
    outcomes = defaultdict(list)
    for box in boxes:
        outcomes[box.run, box.class_id].append(
            (box.score, matches[box.pred_id] is not None)
        )
    with (
        override_skew_thresholds(spark, boxes=steps_per_task)
        if steps_per_task
        else nullcontext()
    ):
        steps = rows(
            calibration.score_calibration(match_predictions(spark, predictions, truth))
        )
    assert steps == [
        (*key, *step, step[3] / step[2])
        for key in sorted(outcomes)
        for step in brute_force.isotonic_steps(outcomes[key])
    ]


def test_confidence_intervals_agree_with_independent_bootstrap(spark):
    predictions, truth = generate_crowded_scenes(4, 25, 3, 260)
    predictions = [row for row in predictions if row[1] == "r"]
    boxes = brute_force.dedupe_and_sort_by_score(predictions)
    matches = brute_force.match_boxes(boxes, truth, 50)
    images = sorted({box.image_id for box in boxes})

    def compute_weighted_map(weights: dict[str, int]) -> float:
        truth_counts = {
            c: sum(
                weights[image]
                for image in images
                for class_id, _ in truth[image]
                if class_id == c
            )
            for c in (0, 1)
        }
        outcomes = {
            c: [
                (b.score, matches[b.pred_id] is not None, weights[b.image_id])
                for b in boxes
                if b.class_id == c
            ]
            for c in truth_counts
        }
        return np.mean(
            [
                brute_force.average_precision(outcomes[c], n_truth)
                for c, n_truth in truth_counts.items()
                if n_truth
            ]
        )

    resample_weights = np.random.default_rng(0).poisson(1, (4000, len(images))).tolist()
    ci_low_min, ci_low_max, ci_high_min, ci_high_max = np.quantile(
        [
            compute_weighted_map(dict(zip(images, row, strict=True)))
            for row in resample_weights
        ],
        [0.0005, 0.1, 0.9, 0.9995],
    )
    predictions += [
        prediction(10**6, None, None, None, "blind", "i1"),
        prediction(10**6 + 1, (0, 0, 1, 1), 0.5, 0, "no_truth", "x"),
    ]
    no_detections_interval, interval = (
        bootstrap.map_confidence_intervals(match_predictions(spark, predictions, truth))
        .orderBy("run")
        .collect()
    )
    assert tuple(no_detections_interval) == ("blind", 1, 0, 0, 0)
    assert (interval.n_images, interval.map50) == (
        len(images),
        pytest.approx(compute_weighted_map(dict.fromkeys(images, 1))),
    )
    assert (
        ci_low_min <= interval.ci_low <= ci_low_max
        and ci_high_min <= interval.ci_high <= ci_high_max
    )


def test_resampled_map_is_independent_of_curve_partitioning(spark):
    predictions, truth = generate_crowded_scenes(6, 40, 3, 700)
    expected = bootstrap.resampled_map(
        match_predictions(spark, predictions, truth), 30
    ).toArrow()
    with override_skew_thresholds(spark, boxes=12):
        assert_same_table(
            bootstrap.resampled_map(
                match_predictions(spark, predictions, truth), 30
            ).toArrow(),
            expected,
        )


def assert_within_allowed_error(estimates, exact_rows: list[dict]) -> None:
    exact_by_key = {(row["run"], row["class_id"]): row for row in exact_rows}
    estimates = estimates.toArrow().to_pylist()
    assert len(estimates) == len(exact_by_key)
    for estimate in estimates:
        expected = exact_by_key[estimate["run"], estimate["class_id"]]
        assert (estimate["n_truth"], estimate["n_predictions"]) == (
            expected["n_truth"],
            expected["n_predictions"],
        )
        tolerance = min(0.005, estimate.get("max_error", 1) + 1e-12)
        assert all(
            abs(estimate[ap] - expected[ap]) <= (tolerance if expected[ap] else 0)
            for ap in ("ap50", "ap50_95")
        )


def test_large_run_does_not_inflate_summary_row_count_of_small_runs(spark):
    truth = {f"i{n}": [(0, (0, 0, 10, 10))] for n in range(120)}
    predictions = [
        prediction(
            n, (0, 0, 10, 10), 0.5, 0, "large" if n < 120 else "small", f"i{n % 120}"
        )
        for n in range(140)
    ]
    with override_skew_thresholds(spark):
        bins_df = summaries.score_summaries(
            match_predictions(spark, predictions, truth, IOU_PCTS)
        )
        assert rows(bins_df.filter("run = 'small'"), "n_truth", "n") == [
            (0, 20),
            (20, 0),
        ]


def test_operating_points_match_hand_computed_values(spark):
    truth = {"a": [(0, (20 * n, 0, 10, 10)) for n in range(10)] + [(1, (0, 50, 5, 5))]}
    # Two true positives, a false positive, then seven true positives: precision drops to 2/3 and recovers to 9/10.
    left_edges = [0, 20, 500, 40, 60, 80, 100, 120, 140, 160, 600]
    predictions = [
        prediction(n, (left, 0, 10, 10), 1 - n / 16)
        for n, left in enumerate(left_edges)
    ]
    assert rows(
        curves.operating_points(match_predictions(spark, predictions, truth)).drop(
            "run"
        )
    ) == [
        (0, 80, 7 / 16, 0.9, 0.9),
        (0, 90, 7 / 16, 0.9, 0.9),
        (0, 95, 15 / 16, 1, 0.2),
        *((1, target, None, None, 0) for target in (80, 90, 95)),
    ]


def test_coverage_totals_count_distinct_images_across_days(spark):
    predictions = [
        prediction(day, (0, 0, 1, 1), 0.5, hour=24 * day) for day in range(3)
    ]
    totals_df = coverage.coverage_totals(
        coverage.daily_coverage(
            make_dataframe(spark, "predictions", predictions + predictions)
        )
    )
    assert rows(totals_df.filter("scored_day = 'ALL'")) == [
        ("ALL", -1, 3, 1),
        ("ALL", 0, 3, 1),
    ]
