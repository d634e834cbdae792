"""Bounding box and distance features, as groups of named SQL expressions. A group may reference earlier groups.

Zero-area, inverted and out-of-bounds boxes are not clamped. Nulls propagate for rows without an object.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbsight.classes import CLASS_HEIGHTS_M
from kerbsight.functions.columns import lookup
from kerbsight.functions.geometry import euclidean_length, pinhole_distance

# Lower bound for heights used as denominators, to avoid division by zero.
MIN_HEIGHT = "1e-6D"

# Precondition for the pinhole formula. Otherwise the fallback is an inverse height, which is not in metres.
PINHOLE_APPLIES = "fx != 0 AND bbox_height > 0"

BOX_SIZE = {
    "bbox_width": "bbox_right - bbox_left",
    "bbox_height": "bbox_bottom - bbox_top",
}
BOX_CENTER = {
    "bbox_cx": "bbox_left + 0.5D * bbox_width",
    "bbox_cy": "bbox_top + 0.5D * bbox_height",
}
BOX_NORMALIZED = {
    "bbox_w_norm": "try_divide(bbox_width, image_width)",
    "bbox_h_norm": "try_divide(bbox_height, image_height)",
}
BOX_ASPECT_RATIO = {"aspect_ratio": f"bbox_width / greatest(bbox_height, {MIN_HEIGHT})"}
# The only feature that is 0 rather than null for rows without an object.
BOX_AREA = {"bbox_area": "coalesce(bbox_width * bbox_height, 0D)"}
TRUE_DISTANCE = {
    "true_depth_m": "loc_z",
    "true_distance_m": euclidean_length("loc_x", "loc_y", "loc_z"),
}


def fallback_distance(heights: Mapping[str, float] = CLASS_HEIGHTS_M) -> dict[str, str]:
    """Return the feature group for the monocular distance estimate, given the real-world height of each class."""
    pinhole = pinhole_distance(lookup(heights, "class"), "fx", "bbox_height")
    return {
        "fallback_distance_m": f"""CASE WHEN {PINHOLE_APPLIES} THEN {pinhole}
            WHEN bbox_h_norm IS NOT NULL THEN 1 / greatest(bbox_h_norm, {MIN_HEIGHT}) END"""
    }


def add_features(objects: DataFrame, *groups: Mapping[str, str]) -> DataFrame:
    """Add the given feature groups. ``objects`` needs box corner, location, image size and intrinsics columns."""
    return objects.selectExpr(
        "*", *(f"{expr} AS {name}" for group in groups for name, expr in group.items())
    )


def add_all_features(
    objects: DataFrame, heights: Mapping[str, float] = CLASS_HEIGHTS_M
) -> DataFrame:
    box_features = (BOX_SIZE, BOX_CENTER, BOX_NORMALIZED, BOX_ASPECT_RATIO, BOX_AREA)
    return add_features(
        objects, *box_features, TRUE_DISTANCE, fallback_distance(heights)
    )
