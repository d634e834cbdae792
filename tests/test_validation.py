"""Tests for the validation jobs: reports, reruns, and metrics checked against a brute-force reference."""

import json
from collections import Counter
from contextlib import nullcontext
from pathlib import Path
from statistics import fmean

import pytest
from kerbsight.jobs.reports import ingest_prediction_files
from kerbsight.operators.evaluation.head_to_head import compare_detections
from kerbsight.operators.evaluation.matching import IOU_PCTS
from kerbsight.operators.experiments.reports import metric_reports, saved_reports
from kerbsight.plans.evaluation import queries
from kerbsight.sources.folders import read_run_files
from tests import brute_force
from tests.builders import at, make_dataframe, prediction
from tests.support import rows, override_skew_thresholds
from tests.test_evaluation import (
    parametrize_plans,
    generate_crowded_scenes,
    label_files,
)


def postprocess_boxes(
    predictions: list[tuple], min_score: float
) -> list[brute_force.Found]:
    boxes = brute_force.dedupe_and_sort_by_score(
        [row for row in predictions if (row[5] or 0) >= 0.001]
    )
    box_counts = Counter()
    post_nms_ids = brute_force.suppress(boxes, 70)
    detections = []
    for box in (box for box in boxes if box.pred_id in post_nms_ids):
        box_counts[box.run, box.image_id] += 1
        if box_counts[box.run, box.image_id] <= 300 and box.score >= min_score:
            detections.append(box)
    return detections


def compute_class_metrics(
    boxes: list[brute_force.Found], ground_truth: dict[str, list[tuple]]
) -> dict[int, tuple]:
    """Return (score_pct, precision, recall, F1, AP50, AP50-95) per ground-truth class for a single run."""
    gt_counts = Counter(
        class_id for objects in ground_truth.values() for class_id, _ in objects
    )
    matches = {
        pct: brute_force.match_boxes(boxes, ground_truth, pct) for pct in IOU_PCTS
    }

    def get_outcomes(class_id: int, iou_pct: int) -> list[tuple]:
        return [
            (box.score, matches[iou_pct][box.pred_id] is not None, 1)
            for box in boxes
            if box.class_id == class_id
        ]

    def compute_pr_f1(class_id: int, score_pct: int) -> tuple:
        tp_flags = [
            is_tp
            for score, is_tp, _ in get_outcomes(class_id, 50)
            if score >= score_pct / 100
        ]
        return (
            sum(tp_flags) / max(len(tp_flags), 1),
            sum(tp_flags) / gt_counts[class_id],
            2 * sum(tp_flags) / (len(tp_flags) + gt_counts[class_id]),
        )

    best_score_pct = max(
        range(101),
        key=lambda pct: round(
            sum(compute_pr_f1(class_id, pct)[2] for class_id in gt_counts), 11
        ),
    )
    aps_by_class = {
        c: [
            brute_force.average_precision(get_outcomes(c, pct), n_gt)
            for pct in IOU_PCTS
        ]
        for c, n_gt in gt_counts.items()
    }
    return {
        class_id: (
            best_score_pct,
            *compute_pr_f1(class_id, best_score_pct),
            aps[0],
            fmean(aps),
        )
        for class_id, aps in aps_by_class.items()
    }


@parametrize_plans
def test_compare_detections_matches_brute_force(spark, is_hot):
    predictions, _ = generate_crowded_scenes(3, 12, 5, 500)
    predictions += [
        prediction(10**6, None, None, None, "r", "x"),
        prediction(10**6 + 1, (0, 0, 5, 5), 0.5, 0, "s", "x"),
    ]
    predictions += [prediction(10**6 + 2, (0, 0, 5, 5), 0.5, 0, "s", "unshared")]
    labelled_images = {"i0", "i1", "i2"}
    boxes = postprocess_boxes(predictions, 0.25)
    shared_images = {row[2] for row in predictions if row[1] == "r"} & {
        row[2] for row in predictions if row[1] == "s"
    }
    expected = []
    for source, images in (
        ("footage", shared_images - labelled_images),
        ("labelled", shared_images & labelled_images),
    ):
        baseline, variant = (
            [box for box in boxes if box.run == run and box.image_id in images]
            for run in "rs"
        )
        reference_boxes = {
            image: [
                (box.class_id, box.box)
                for box in sorted(baseline)
                if box.image_id == image
            ]
            for image in images
        }
        n_agreed = sum(
            index is not None
            for index in brute_force.match_boxes(variant, reference_boxes, 50).values()
        )
        no_detection_counts = (
            len(images - {box.image_id for box in run_boxes})
            for run_boxes in (baseline, variant)
        )
        metrics = (
            len(images),
            len(baseline),
            len(variant),
            *no_detection_counts,
            n_agreed,
            2 * n_agreed / (len(baseline) + len(variant)),
        )
        expected.append((1, "r", "s", source, *metrics))

    pairs_df = spark.sql(
        "SELECT 1L AS experiment_id, 'r' AS baseline_run, 's' AS variant_run"
    )
    with (
        override_skew_thresholds(spark, boxes=40, broadcast_rows=0)
        if is_hot
        else nullcontext()
    ):
        labels_df = label_files(spark, dict.fromkeys(labelled_images, []))
        assert (
            rows(
                compare_detections(
                    make_dataframe(spark, "predictions", predictions),
                    labels_df,
                    pairs_df,
                )
            )
            == expected
        )
