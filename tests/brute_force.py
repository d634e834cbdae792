"""Sequential reference implementations of the order-dependent algorithms, used to verify the distributed versions."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from typing import NamedTuple


class Found(NamedTuple):
    pred_id: int
    run: str
    image_id: str
    class_id: int
    box: tuple
    score: float


def dedupe_and_sort_by_score(log_rows: list[tuple]) -> list[Found]:
    """Deduplicate prediction log rows and sort them by descending score. Assumes the rows are valid."""
    return sorted(
        {Found(*row[:4], tuple(row[4]), row[5]) for row in log_rows},
        key=lambda pred: (-pred.score, pred.pred_id),
    )


def intersection_and_union(a: tuple, b: tuple) -> tuple[float, float]:
    """Return the intersection and union areas of two (left, top, width, height) boxes, or (0, 1) if disjoint."""
    width = min(a[0] + a[2], b[0] + b[2]) - max(a[0], b[0])
    height = min(a[1] + a[3], b[1] + b[3]) - max(a[1], b[1])
    if width <= 0 or height <= 0:
        return 0.0, 1.0
    return width * height, a[2] * a[3] + b[2] * b[3] - width * height


def suppress(
    predictions: list[Found], iou_pct: int, by_class: bool = True
) -> dict[int, int]:
    """Run greedy non-maximum suppression and map each kept ``pred_id`` to the number of boxes it suppressed."""
    kept_by_group = defaultdict(list)
    suppressed_counts = {}
    for pred in predictions:
        kept_preds = kept_by_group[pred.run, pred.image_id, by_class and pred.class_id]
        for kept_pred in kept_preds:
            intersection, union = intersection_and_union(pred.box, kept_pred.box)
            if 100 * intersection > iou_pct * union:
                suppressed_counts[kept_pred.pred_id] += 1
                break
        else:
            kept_preds.append(pred)
            suppressed_counts[pred.pred_id] = 0
    return suppressed_counts


def match_boxes(
    predictions: list[Found],
    ground_truth: dict[str, list[tuple]],
    iou_pct: int,
    by_class: bool = True,
) -> dict[int, int | None]:
    """Greedily match each ``pred_id`` to a ground-truth object index, or None if unmatched.

    ``ground_truth`` lists each image's objects as (class id, box) pairs.
    """
    matched_objects, matches = set(), {}
    for pred in predictions:
        candidates = []
        for index, (class_id, box) in enumerate(ground_truth.get(pred.image_id, [])):
            intersection, union = intersection_and_union(pred.box, box)
            is_unmatched = (pred.run, pred.image_id, index) not in matched_objects
            if (
                is_unmatched
                and (class_id == pred.class_id or not by_class)
                and 100 * intersection >= iou_pct * union
            ):
                candidates.append((-intersection / union, index))
        matches[pred.pred_id] = min(candidates)[1] if candidates else None
        matched_objects.add((pred.run, pred.image_id, matches[pred.pred_id]))
    return matches


def average_precision(outcomes: list[tuple[float, bool, int]], n_truth: int) -> float:
    """Compute 101-point interpolated AP from (score, is true positive, weight) tuples."""
    pr_points, tp, n_predictions = {}, 0, 0
    for score, is_tp, weight in sorted(outcomes, reverse=True):
        tp = tp + weight * is_tp
        n_predictions = n_predictions + weight
        pr_points[score] = (tp, tp / max(n_predictions, 1))
    max_precision = [0.0] * 102
    for tp, precision in pr_points.values():
        max_precision[100 * tp // n_truth] = max(
            max_precision[100 * tp // n_truth], precision
        )
    for level in range(100, -1, -1):
        max_precision[level] = max(max_precision[level], max_precision[level + 1])
    return sum(max_precision) / 101


def components(predictions: list[Found]) -> dict[int, int]:
    """Return the size of each connected component of boxes linked by IoU >= 0.5, keyed by its smallest ``pred_id``."""
    unvisited, sizes = sorted(predictions), {}
    while unvisited:
        component = [unvisited.pop(0)]
        for member in component:
            for other in [
                pred
                for pred in unvisited
                if (pred.image_id, pred.class_id) == (member.image_id, member.class_id)
            ]:
                intersection, union = intersection_and_union(member.box, other.box)
                if 100 * intersection >= 50 * union:
                    unvisited.remove(other)
                    component.append(other)
        sizes[component[0].pred_id] = len(component)
    return sizes


def isotonic_steps(outcomes: list[tuple[float, bool]]) -> list[tuple]:
    """Fit an isotonic regression from the vertices of the greatest convex minorant.

    Return (min score, max score, box count, true positive count) for each step.
    """
    steps, remaining = [], sorted(outcomes)
    while remaining:
        ends = [
            end
            for end in range(1, len(remaining) + 1)
            if end == len(remaining) or remaining[end][0] != remaining[end - 1][0]
        ]
        end = min(
            ends,
            key=lambda end: (
                Fraction(sum(is_tp for _, is_tp in remaining[:end]), end),
                -end,
            ),
        )
        steps.append(
            (
                remaining[0][0],
                remaining[end - 1][0],
                end,
                sum(is_tp for _, is_tp in remaining[:end]),
            )
        )
        remaining = remaining[end:]
    return steps
