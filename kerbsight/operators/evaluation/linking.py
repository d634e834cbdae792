"""Cluster overlapping boxes into connected components, within one task or across tasks for oversized images.

Two boxes are linked if they have the same image and class and an IoU of at least 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from kerbsight.functions.columns import exprs
from kerbsight.functions.geometry import Box, Overlap
from kerbsight.functions.overlaps import label_overlap_components
from kerbsight.limits import max_group_boxes
from kerbsight.operators.evaluation.predictions import GEOMETRY
from kerbsight.operators.graphs import connected_components, relabel
from kerbsight.operators.ordering import running_totals, repartition_by_keys
from kerbsight.storage import checkpoint

# The cells and tiles below are sized for this threshold.
LINK_IOU_PCT = 50

_GROUP_KEYS = ["image_id", "class_id"]
_CELL_KEYS = [*_GROUP_KEYS, "cell_key"]
_BOX = Box.sized("box")
_AXES = {"x": (_BOX.left, _BOX.width), "y": (_BOX.top, _BOX.height)}
_EDGES = ("left", "top", "right", "bottom")

# Boxes whose side lengths are within a third of an octave, and whose centres are within a sixth of a side, have an IoU
# above 0.53. All boxes in a cell are therefore linked and need no pairwise comparison.
_LEVELS_PER_OCTAVE = 3
_CELLS_PER_SIDE = 6


def cluster_within_lists(groups: DataFrame, label_col: str) -> DataFrame:
    """Explode ``members`` arrays and label each member with the minimum ``pred_id`` in its ``box``'s component."""
    labelled = groups.withColumn(
        "labels", label_overlap_components("members.box", LINK_IOU_PCT)
    )
    exploded = labelled.selectExpr("*", "posexplode(members) AS (slot, member)")
    return exploded.selectExpr(
        *groups.drop("members").columns, "member.*", f"labels[slot] AS {label_col}"
    )


def cluster_across_tasks(boxes: DataFrame) -> DataFrame:
    """Label each ``box`` with its component's exact ``first_pred_id``, avoiding all-pairs joins in dense clusters.

    Each grid cell is represented by its first box. Representatives are linked within chunks and then across chunks,
    which resolves nearly all components. The remaining boxes of two cells are compared only if the cells are still
    in different components and their extents allow a link.
    """
    has_area = f"{_BOX.right} > {_BOX.left} AND {_BOX.bottom} > {_BOX.top}"
    boxes = checkpoint(
        boxes.selectExpr(
            "*", "box.class_id", f"if({has_area}, {_cell_key()}, NULL) AS cell_key"
        )
    )
    binned_boxes = boxes.filter("cell_key IS NOT NULL")
    extent = ", ".join(
        f"{agg}({getattr(_BOX, edge)}) AS {agg}_{edge}"
        for edge in _EDGES
        for agg in ("min", "max")
    )
    cells = checkpoint(
        binned_boxes.groupBy(*_CELL_KEYS).agg(
            *exprs("min(box) AS box", f"struct({extent}) AS extent")
        )
    )
    cells = checkpoint(_cluster_within_chunks(cells))
    members = binned_boxes.join(
        cells.selectExpr(*_CELL_KEYS, "box.pred_id AS cell"), _CELL_KEYS
    )

    candidate_pairs = checkpoint(_candidate_cell_pairs(cells))
    representatives_overlap = Overlap(
        Box.sized("one.box"), Box.sized("other.box")
    ).reaches(LINK_IOU_PCT)
    coarse_labels = connected_components(
        candidate_pairs.filter(representatives_overlap)
    )
    unresolved_pairs = relabel(
        relabel(candidate_pairs, "a", coarse_labels), "b", coarse_labels
    ).filter("a != b")
    refined_labels = connected_components(_verify_cell_pairs(unresolved_pairs, members))

    components = relabel(relabel(cells, "part", coarse_labels), "part", refined_labels)
    clustered = binned_boxes.join(
        components.selectExpr(*_CELL_KEYS, "part AS first_pred_id"), _CELL_KEYS
    )
    singletons = boxes.filter("cell_key IS NULL").selectExpr(
        "image_id", "run", "box", "box.pred_id AS first_pred_id"
    )
    return singletons.unionByName(clustered.select(*singletons.columns))


def _size_level(size: str) -> str:
    return f"floor({_LEVELS_PER_OCTAVE} * log2({size}))"


def _cell_key() -> str:
    fields = []
    for axis, (start, size) in _AXES.items():
        side = f"pow(2, {_size_level(size)} / {_LEVELS_PER_OCTAVE})"
        position = f"rint({_CELLS_PER_SIDE} * ({start} + {size} / 2) / {side})"
        fields += [f"{_size_level(size)} AS level_{axis}", f"{position} AS {axis}"]
    return f"struct({', '.join(fields)})"


def _cluster_within_chunks(cells: DataFrame) -> DataFrame:
    """Cluster cell representatives within vertical strips of bounded size, adding the component id as ``part``."""
    chunk = expr(f"(place - 1) DIV {max_group_boxes(cells.sparkSession)} AS chunk")
    ranked = running_totals(
        cells,
        _GROUP_KEYS,
        ["box.bbox_left", "box.pred_id"],
        {"place": "1"},
        largest_group=cells.count(),
    )
    chunks = ranked.groupBy(*_GROUP_KEYS, chunk).agg(
        expr("collect_list(struct(box, cell_key, extent)) AS members")
    )
    return cluster_within_lists(chunks.drop("chunk"), "part")


def _best_overlap_box(extent: str, target: Box) -> Box:
    """Return the box within ``extent`` that best overlaps ``target``, by clamping each edge to its allowed range."""
    left, top, right, bottom = (
        f"least(greatest({getattr(target, edge)}, {extent}.min_{edge}), {extent}.max_{edge})"
        for edge in _EDGES
    )
    return Box.between(left, top, right, bottom)


def _bounding_box(extent: str) -> Box:
    return Box.between(
        f"{extent}.min_left",
        f"{extent}.min_top",
        f"{extent}.max_right",
        f"{extent}.max_bottom",
    )


def _may_contain_centre(outer_cell: str, inner_cell: str) -> str:
    """Build a cheap SQL prefilter for whether a box in ``outer_cell`` could contain a box centre in ``inner_cell``."""
    outer = f"{outer_cell}.extent"
    inner = f"{inner_cell}.extent"
    conditions = []
    for low, high, side in (("left", "right", "width"), ("top", "bottom", "height")):
        tolerance = f"{inner_cell}.box.bbox_{side} / 64"
        conditions.append(
            f"2 * {outer}.min_{low} <= {inner}.max_{low} + {inner}.max_{high} + {tolerance}"
        )
        conditions.append(
            f"{inner}.min_{low} + {inner}.min_{high} <= 2 * {outer}.max_{high} + {tolerance}"
        )
    return " AND ".join(conditions)


def _candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Find cell pairs (``one``, ``other``) in different components (``a``, ``b``) whose extents allow a link.

    Linked boxes differ by at most an octave per side, and each contains the other's centre. Cells can therefore be
    spatially joined on a grid whose tile size scales with the octave, which bounds the number of cells per tile.
    """
    cells = repartition_by_keys(cells, _CELL_KEYS, cells.count()).selectExpr(
        *_CELL_KEYS, "part", "box", "struct(box, extent) AS cell"
    )
    indexed_cells, probe_cells = cells, cells
    for axis, (start, size) in _AXES.items():
        octave = f"octave_{axis}"
        centre = f"({start} + {size} / 2)"
        tile_size = f"pow(2, octave_{axis} + 1)"
        min_octave, cell_octave, max_octave = (
            f"floor((cell_key.level_{axis} + {shift}) / {_LEVELS_PER_OCTAVE})"
            for shift in (-_LEVELS_PER_OCTAVE - 1, 0, _LEVELS_PER_OCTAVE + 1)
        )
        indexed_cells = indexed_cells.selectExpr(
            "*",
            f"{cell_octave} AS {octave}",
            f"floor({centre} / {tile_size}) AS {axis}",
        )
        # Linked centres are at most half the smaller side apart, each within a cell width of its representative.
        radius = f"(least({tile_size}, 1.3D * {size}) / 2 + ({tile_size} + {size}) / {_CELLS_PER_SIDE})"
        # Links are symmetric, so probing only towards wider boxes still finds every pair.
        octaves = (
            f"sequence({cell_octave if axis == 'x' else min_octave}, {max_octave})"
        )
        tiles = f"sequence(floor(({centre} - {radius}) / {tile_size}), floor(({centre} + {radius}) / {tile_size}))"
        probe_cells = probe_cells.selectExpr("*", f"explode({octaves}) AS {octave}")
        probe_cells = probe_cells.selectExpr("*", f"explode({tiles}) AS {axis}")

    tile_keys = [*_GROUP_KEYS, "octave_x", "octave_y", *_AXES]
    probes_by_tile = probe_cells.groupBy(*tile_keys, expr("part AS a")).agg(
        expr("collect_list(cell) AS visitors")
    )
    cells_by_tile = indexed_cells.groupBy(*tile_keys, expr("part AS b")).agg(
        expr("collect_list(cell) AS hosts")
    )
    max_overlap = Overlap(
        _best_overlap_box("one.extent", _bounding_box("other.extent")),
        _best_overlap_box("other.extent", _bounding_box("one.extent")),
    )
    return (
        probes_by_tile.join(cells_by_tile, tile_keys)
        .filter("a != b")
        .selectExpr("a", "b", "hosts", "explode(visitors) AS one")
        .selectExpr("a", "b", "one", "explode(hosts) AS other")
        .filter(
            " AND ".join(
                [
                    _may_contain_centre("one", "other"),
                    _may_contain_centre("other", "one"),
                ]
            )
        )
        .filter(max_overlap.reaches(LINK_IOU_PCT - 1))
    )


def _verify_cell_pairs(unresolved_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the unresolved cell pairs that have at least one link between their member boxes."""
    geometries = members.select(
        "cell", struct(*(f"box.{name}" for name in GEOMETRY)).alias("box")
    ).distinct()
    pairs = unresolved_pairs.selectExpr(
        "a",
        "b",
        "one.box.pred_id AS cell",
        "other.box.pred_id AS target",
        "other.extent",
    ).distinct()
    candidates = pairs.join(geometries, "cell").filter(
        Overlap(_BOX, _best_overlap_box("extent", _BOX)).reaches(LINK_IOU_PCT - 1)
    )
    target_boxes = geometries.selectExpr("cell AS partner_cell", "box AS partner")
    is_linked = Overlap(_BOX, Box.sized("partner")).reaches(LINK_IOU_PCT)
    return candidates.join(
        target_boxes, expr(f"target = partner_cell AND {is_linked}"), "left_semi"
    )
