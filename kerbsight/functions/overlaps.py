"""Non-maximum suppression (NMS), box matching and overlap clustering, vectorised across the groups in an Arrow batch.

Each step of greedy NMS and matching depends on earlier steps, so window functions cannot express them. Spark groups,
sorts and limits the boxes; these UDFs take one list of boxes per row and return per-box results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kerbsight.functions.lists import (
    field_values,
    list_lengths,
    build_list_array,
    parent_indices,
)

# Number of candidate pairs evaluated per block, to bound task memory.
_PAIRS_PER_BLOCK = 1 << 18
# Maximum number of boxes per group compared pairwise before the kept boxes suppress the remaining ones.
_MAX_NMS_BATCH_SIZE = 512


class _Boxes(NamedTuple):
    """Bounding boxes stored as parallel arrays. Boxes are only compared within the same ``group``."""

    group: np.ndarray
    left: np.ndarray
    top: np.ndarray
    right: np.ndarray
    bottom: np.ndarray
    area: np.ndarray


def _flatten_boxes(
    box_lists: pa.Array, by_class: np.ndarray | bool
) -> tuple[_Boxes, np.ndarray]:
    """Flatten lists of box structs, returning the boxes and their parent row indices."""
    row_idx = parent_indices(box_lists)
    get_field = partial(field_values, box_lists)
    left = get_field("bbox_left")
    top = get_field("bbox_top")
    if "bbox_width" in box_lists.type.value_type.names:
        width = get_field("bbox_width")
        height = get_field("bbox_height")
        right, bottom = left + width, top + height
    else:
        right = get_field("bbox_right")
        bottom = get_field("bbox_bottom")
        width, height = right - left, bottom - top
    group = (row_idx << 31) + np.where(
        np.broadcast_to(by_class, len(box_lists))[row_idx], get_field("class_id"), 0
    )
    return (
        _Boxes(
            group,
            left,
            top,
            right,
            bottom,
            np.maximum(width, 0) * np.maximum(height, 0),
        ),
        row_idx,
    )


def _index_within_group(keys: np.ndarray) -> np.ndarray:
    """Return each element's index within its group. ``keys`` must be sorted non-negative integers."""
    index = np.arange(len(keys))
    return index - np.maximum.accumulate(
        np.where(np.diff(keys, prepend=-1) != 0, index, 0)
    )


def _sort_key(group: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Encode ``(group, x)`` as a composite sort key so that one binary search covers all groups.

    This relies on NumPy ordering complex numbers by real part, then imaginary part.
    """
    key = group.astype(np.complex128)
    key.imag = x
    return key


def _intersection_and_union(
    a: _Boxes, i: np.ndarray, b: _Boxes, j: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the intersection and union areas of the pairs ``a[i]``, ``b[j]``."""
    width = np.minimum(a.right[i], b.right[j]) - np.maximum(a.left[i], b.left[j])
    height = np.minimum(a.bottom[i], b.bottom[j]) - np.maximum(a.top[i], b.top[j])
    intersection = np.maximum(width, 0) * np.maximum(height, 0)
    return intersection, a.area[i] + b.area[j] - intersection


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges given by start and length into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(counts) + counts)[range_idx],
    )


def _iter_candidate_pairs(
    a: _Boxes,
    probes: np.ndarray,
    b: _Boxes,
    targets: np.ndarray,
    min_iou: np.ndarray | float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (probe, target) index pairs whose IoU could be at least ``min_iou``.

    Box IoU cannot exceed the IoU of the horizontal extents, which restricts a target's left edge to a narrow range.
    """
    keys = _sort_key(b.group[targets], b.left[targets])
    order = np.argsort(keys)
    keys, targets = keys[order], targets[order]
    group = a.group[probes]
    left = a.left[probes]
    width = a.right[probes] - a.left[probes]
    relaxed_iou = np.maximum(0.999 * min_iou, 1e-300)
    starts = np.searchsorted(
        keys, _sort_key(group, left - width * (1 / relaxed_iou - 1))
    )
    counts = (
        np.searchsorted(
            keys, _sort_key(group, left + width * (1 - relaxed_iou)), side="right"
        )
        - starts
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _PAIRS_PER_BLOCK)) + 1
    for block in np.split(np.arange(len(probes)), split_points):
        range_idx, target_idx = _expand_ranges(starts[block], counts[block])
        yield probes[block][range_idx], targets[target_idx]


def _find_overlapping_pairs(
    a: _Boxes,
    probes: np.ndarray,
    b: _Boxes,
    targets: np.ndarray,
    min_iou: np.ndarray | float,
    predicate: Callable,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of intersecting pairs that satisfy ``predicate(probe, intersection, union)``."""
    pairs = []
    for i, j in _iter_candidate_pairs(a, probes, b, targets, min_iou):
        intersection, union = _intersection_and_union(a, i, b, j)
        is_match = (intersection > 0) & predicate(i, intersection, union)
        pairs.append((i[is_match], j[is_match]))
    return np.concatenate([i for i, _ in pairs]), np.concatenate([j for _, j in pairs])


def _greedy_nms(
    boxes: _Boxes,
    thresholds: np.ndarray,
    exceeds_threshold: Callable,
    can_suppress: np.ndarray,
) -> np.ndarray:
    """Run greedy NMS, mapping each box to the index of the first kept box that suppresses it, or to its own index.

    Each iteration runs NMS on a batch of the top-ranked pending boxes per group, then uses the kept boxes to suppress
    the rest. A cluster of near-duplicates therefore costs one comparison per box rather than one per pair.
    """
    suppressed_by = np.arange(len(boxes.group))
    pending = np.argsort(boxes.group, kind="stable")
    pending = pending[boxes.area[pending] > 0]
    batch_size = 4
    while can_suppress[pending].any():
        batch = pending[
            (_index_within_group(boxes.group[pending]) < batch_size)
            & can_suppress[pending]
        ]
        later, earlier = _find_overlapping_pairs(
            boxes, batch, boxes, batch, thresholds[batch], exceeds_threshold
        )
        later, earlier = later[earlier < later], earlier[earlier < later]
        keep_idx = batch
        while later.size:
            suppressed_idx = later[~np.isin(earlier, later)]
            keep_idx = keep_idx[~np.isin(keep_idx, suppressed_idx)]
            is_unresolved = ~np.isin(later, suppressed_idx) & ~np.isin(
                earlier, suppressed_idx
            )
            later = later[is_unresolved]
            earlier = earlier[is_unresolved]
        pending = pending[~np.isin(pending, keep_idx)]
        np.minimum.at(
            suppressed_by,
            *_find_overlapping_pairs(
                boxes, pending, boxes, keep_idx, thresholds[pending], exceeds_threshold
            ),
        )
        pending = pending[suppressed_by[pending] == pending]
        batch_size = min(2 * batch_size, _MAX_NMS_BATCH_SIZE)
    return suppressed_by


def _greedy_assign(
    box_idx: np.ndarray, target_idx: np.ndarray, n_boxes: int, n_targets: int
) -> np.ndarray:
    """Greedily assign boxes to targets one-to-one, given candidate pairs sorted by box and then by preference.

    A box is assigned its preferred target once no earlier unassigned box has that target as a candidate.
    """
    assignments = np.full(n_boxes, -1)
    is_available = np.ones(n_targets, bool)
    while box_idx.size:
        earliest_box = np.full(n_targets, n_boxes)
        np.minimum.at(earliest_box, target_idx, box_idx)
        can_assign = (np.diff(box_idx, prepend=-1) != 0) & (
            earliest_box[target_idx] == box_idx
        )
        assignments[box_idx[can_assign]] = target_idx[can_assign]
        is_available[target_idx[can_assign]] = False
        is_pending = (assignments[box_idx] < 0) & is_available[target_idx]
        box_idx = box_idx[is_pending]
        target_idx = target_idx[is_pending]
    return assignments


def _union_sets(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of ``i`` and ``j``, compressing all paths to the smallest member of each set."""
    while (is_disjoint := root[i] != root[j]).any():
        i, j = root[i[is_disjoint]], root[j[is_disjoint]]
        np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _find_overlap_components(boxes: _Boxes, iou_pct: int) -> np.ndarray:
    """Label each box with its connected component in the overlap graph.

    Each box is compared with the boxes to its right, skipping consecutive runs already in the same component.
    """
    order = np.argsort(_sort_key(boxes.group, boxes.left))
    boxes = _Boxes(*(values[order] for values in boxes))
    max_left = boxes.left + np.maximum(boxes.right - boxes.left, 0) * (
        1 - 0.00999 * iou_pct
    )
    stop = np.searchsorted(
        _sort_key(boxes.group, boxes.left),
        _sort_key(boxes.group, max_left),
        side="right",
    )
    root = np.arange(len(order))
    cursor = root + 1
    active = np.flatnonzero((cursor < stop) & (boxes.area > 0))
    while active.size:
        counts = np.minimum(
            stop[active] - cursor[active], 1 + _PAIRS_PER_BLOCK // active.size
        )
        range_idx, j = _expand_ranges(cursor[active], counts)
        i = active[range_idx]
        i, j = i[root[i] != root[j]], j[root[i] != root[j]]
        intersection, union = _intersection_and_union(boxes, i, boxes, j)
        is_connected = (intersection > 0) & (100 * intersection >= iou_pct * union)
        root = _union_sets(root, i[is_connected], j[is_connected])
        cursor[active] += counts
        run_ends = np.flatnonzero(np.diff(root, append=-1)) + 1
        same_component_idx = active[root[cursor[active] - 1] == root[active]]
        cursor[same_component_idx] = run_ends[
            np.searchsorted(run_ends, cursor[same_component_idx])
        ]
        active = active[cursor[active] < stop[active]]
    return root[np.argsort(order)]


def non_max_suppression(
    boxes: Column | str,
    iou_threshold: Column | str,
    by_class: Column | str,
    top_k: Column | str,
    as_ratio: bool = False,
) -> Column:
    """Apply greedy non-maximum suppression to each list of boxes, which must be sorted best first.

    A box is suppressed by the first kept box whose IoU with it exceeds ``iou_threshold``, which is a percentage, or a
    fraction if ``as_ratio`` is set. Only the first ``top_k`` boxes can suppress others. The result contains each
    remaining box's ``position`` and ``n_suppressed``, the number of boxes it suppressed.
    """

    def suppress(
        box_lists: pa.Array,
        row_thresholds: pa.Array,
        by_class_flags: pa.Array,
        row_top_k: pa.Array,
    ) -> pa.Array:
        with np.errstate(all="ignore"):
            flat_boxes, row_idx = _flatten_boxes(
                box_lists, by_class_flags.to_numpy(zero_copy_only=False)
            )
            thresholds = row_thresholds.to_numpy()[row_idx]
            positions = _index_within_group(row_idx)

            def exceeds_threshold(
                i: np.ndarray, intersection: np.ndarray, union: np.ndarray
            ) -> np.ndarray:
                return (
                    intersection / union > thresholds[i]
                    if as_ratio
                    else 100 * intersection > thresholds[i] * union
                )

            suppressed_by = _greedy_nms(
                flat_boxes,
                thresholds if as_ratio else thresholds / 100,
                exceeds_threshold,
                positions < row_top_k.to_numpy()[row_idx],
            )
        cluster_sizes = np.bincount(suppressed_by, minlength=len(row_idx))
        keep_idx = np.flatnonzero(cluster_sizes)
        kept_boxes = pa.StructArray.from_arrays(
            [
                pa.array(positions[keep_idx], pa.int32()),
                pa.array(cluster_sizes[keep_idx] - 1),
            ],
            ["position", "n_suppressed"],
        )
        return build_list_array(
            kept_boxes, np.bincount(row_idx[keep_idx], minlength=len(box_lists))
        )

    return arrow_udf(suppress, "ARRAY<STRUCT<position: INT, n_suppressed: BIGINT>>")(
        boxes, iou_threshold, by_class, top_k
    )


def nms_keep_masks(
    boxes: Column | str, iou_pcts: Sequence[int], by_class: bool, max_detections: int
) -> Column:
    """Compute :func:`non_max_suppression` keep masks at several IoU thresholds, capping the detections at each.

    Element ``[b][t]`` is true if box ``b`` is among the top ``max_detections`` boxes remaining at ``iou_pcts[t]``.
    """

    def suppress(box_lists: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            flat_boxes, row_idx = _flatten_boxes(box_lists, by_class)
            keep_mask, active = np.zeros(
                (len(row_idx), len(iou_pcts)), bool
            ), np.arange(len(row_idx))
            for threshold_idx in np.argsort(iou_pcts):
                pct, active_boxes = iou_pcts[threshold_idx], _Boxes(
                    *(values[active] for values in flat_boxes)
                )
                suppressed_by = _greedy_nms(
                    active_boxes,
                    np.full(len(active), pct / 100),
                    lambda _, intersection, union, pct=pct: 100 * intersection
                    > pct * union,
                    np.ones(len(active), bool),
                )
                suppressed_idx = active[suppressed_by != np.arange(len(active))]
                keep_idx = np.delete(np.arange(len(row_idx)), suppressed_idx)
                keep_mask[
                    keep_idx[_index_within_group(row_idx[keep_idx]) < max_detections],
                    threshold_idx,
                ] = True
                # A group with no suppressed boxes at this threshold has none at higher thresholds, so skip it.
                active = active[
                    np.isin(active_boxes.group, flat_boxes.group[suppressed_idx])
                ]
        return build_list_array(
            build_list_array(
                pa.array(keep_mask.ravel()), np.full(len(row_idx), len(iou_pcts))
            ),
            list_lengths(box_lists),
        )

    return arrow_udf(suppress, "ARRAY<ARRAY<BOOLEAN>>")(boxes)


def _match_at_thresholds(
    box_lists: pa.Array,
    gt_lists: pa.Array,
    iou_pcts: Sequence[int],
    by_class: bool,
    keep_mask: np.ndarray | None = None,
) -> pa.Array:
    """Match boxes to ground truth at each IoU threshold.

    If ``keep_mask`` is given, box ``b`` is considered at threshold ``t`` only if ``keep_mask[b, t]`` is true.
    """
    min_iou_pct = min(iou_pcts)
    with np.errstate(all="ignore"):
        pred_boxes, row_idx = _flatten_boxes(box_lists, by_class)
        gt_boxes, gt_row_idx = _flatten_boxes(gt_lists, by_class)
        pred_idx, gt_idx = _find_overlapping_pairs(
            pred_boxes,
            np.flatnonzero(pred_boxes.area > 0),
            gt_boxes,
            np.flatnonzero(gt_boxes.area > 0),
            min_iou_pct / 100,
            lambda _, intersection, union: 100 * intersection >= min_iou_pct * union,
        )
        intersection, union = _intersection_and_union(
            pred_boxes, pred_idx, gt_boxes, gt_idx
        )
        order = np.lexsort((gt_idx, -intersection / union, pred_idx))
    lengths = list_lengths(box_lists)
    gt_positions = np.append(_index_within_group(gt_row_idx), -1)
    offsets = (np.cumsum(lengths) - lengths)[row_idx] * len(
        iou_pcts
    ) + _index_within_group(row_idx)
    matches = np.empty(len(row_idx) * len(iou_pcts), np.int32)
    for threshold_idx, iou_pct in enumerate(iou_pcts):
        pairs = order[100 * intersection[order] >= iou_pct * union[order]]
        pairs = (
            pairs
            if keep_mask is None
            else pairs[keep_mask[pred_idx[pairs], threshold_idx]]
        )
        matches[offsets + threshold_idx * lengths[row_idx]] = gt_positions[
            _greedy_assign(
                pred_idx[pairs], gt_idx[pairs], len(row_idx), len(gt_row_idx)
            )
        ]
    per_threshold = build_list_array(
        pa.array(matches), np.repeat(lengths, len(iou_pcts))
    )
    return build_list_array(per_threshold, np.full(len(lengths), len(iou_pcts)))


def match_boxes(
    boxes: Column | str,
    ground_truth: Column | str,
    iou_pcts: Sequence[int],
    by_class: bool,
) -> Column:
    """Greedily match each list of boxes, sorted best first, one-to-one with a list of ground-truth objects.

    Element ``[t][b]`` is the position of the object matched to box ``b`` at ``iou_pcts[t]``, or -1. Each box is
    assigned the unmatched object with the highest IoU at or above the threshold. Ties go to the earliest object.
    """

    def match(box_lists: pa.Array, gt_lists: pa.Array) -> pa.Array:
        return _match_at_thresholds(box_lists, gt_lists, iou_pcts, by_class)

    return arrow_udf(match, "ARRAY<ARRAY<INT>>")(boxes, ground_truth)


def match_masked_boxes(
    boxes: Column | str,
    ground_truth: Column | str,
    keep_masks: Column | str,
    iou_pcts: Sequence[int],
) -> Column:
    """Like per-class :func:`match_boxes`, but consider box ``b`` at threshold ``t`` only if ``keep_masks[b][t]``."""

    def match(
        box_lists: pa.Array, gt_lists: pa.Array, mask_lists: pa.Array
    ) -> pa.Array:
        keep_mask = (
            mask_lists.flatten()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(iou_pcts))
        )
        return _match_at_thresholds(box_lists, gt_lists, iou_pcts, True, keep_mask)

    return arrow_udf(match, "ARRAY<ARRAY<INT>>")(boxes, ground_truth, keep_masks)


def label_overlap_components(boxes: Column | str, iou_pct: int) -> Column:
    """Label each box with the smallest ``pred_id`` in its connected component of overlapping same-class boxes."""

    def label_components(box_lists: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            component_ids = _find_overlap_components(
                _flatten_boxes(box_lists, True)[0], iou_pct
            )
        min_pred_ids = np.full(len(component_ids), np.iinfo(np.int64).max)
        np.minimum.at(
            min_pred_ids, component_ids, box_lists.flatten().field("pred_id").to_numpy()
        )
        return build_list_array(
            pa.array(min_pred_ids[component_ids]), list_lengths(box_lists)
        )

    return arrow_udf(label_components, "ARRAY<BIGINT>")(boxes)
