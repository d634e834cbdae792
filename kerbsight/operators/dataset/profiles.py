"""Descriptive statistics of the clean table."""

from pyspark.sql import DataFrame

from kerbsight.classes import CLASS_IDS, EMPTY_CLASS
from kerbsight.functions.columns import exprs
from kerbsight.functions.geometry import depth_band
from kerbsight.operators.dataset.export import encode_classes, label_coordinates
from kerbsight.operators.extraction.clean import OBJECT_IDX, object_rows
from kerbsight.operators.extraction.features import PINHOLE_APPLIES
from kerbsight.operators.ordering import aggregate_with_medians

QUANTILE_FEATURES = (
    "bbox_area",
    "aspect_ratio",
    "true_distance_m",
    "fallback_distance_m",
)
QUANTILE_PCTS = (1, 5, 25, 50, 75, 95, 99)


def class_statistics(clean: DataFrame) -> DataFrame:
    """Compute frequency, box size, aspect ratio and distance statistics per class and for ``ALL`` classes.

    Size statistics only include boxes with positive area. Distance statistics only include objects with known depth.
    """
    has_area = "bbox_width > 0 AND bbox_height > 0"
    objects = object_rows(clean).selectExpr(
        "explode(array(class, 'ALL')) AS class",
        "file_name",
        *(
            f"if({has_area}, {name}, NULL) AS {name}"
            for name in ("bbox_width", "bbox_height", "aspect_ratio")
        ),
        "if(true_depth_m > 0, true_distance_m, NULL) AS distance",
    )
    agg_exprs = (
        "count(*) AS n_objects",
        "count(DISTINCT file_name) AS n_images",
        "avg(bbox_width) AS mean_width",
        "avg(bbox_height) AS mean_height",
        "avg(bbox_width * bbox_height) AS mean_area",
        "min(distance) AS min_distance_m",
        "max(distance) AS max_distance_m",
    )
    summary = aggregate_with_medians(
        objects,
        ["class"],
        agg_exprs,
        {"median_aspect": "aspect_ratio", "median_distance_m": "distance"},
    )
    distance_cols = "min_distance_m, median_distance_m, max_distance_m"
    return summary.selectExpr(f"* EXCEPT ({distance_cols})", *distance_cols.split(", "))


def fallback_distance_error(clean: DataFrame) -> DataFrame:
    """Compute the error of the camera-only distance against the measured one, by class, formula and depth band."""
    errors = clean.filter("true_depth_m > 0").selectExpr(
        "class",
        f"if({PINHOLE_APPLIES}, 'pinhole', 'inverse_height') AS branch",
        f"{depth_band('true_depth_m')} AS band_m",
        "fallback_distance_m - true_distance_m AS error",
        "try_divide(abs(error), true_distance_m) AS rel_error",
    )
    agg_exprs = (
        "count(*) AS n_objects",
        "avg(error) AS mean_error_m",
        "avg(abs(error)) AS mean_abs_error_m",
        "sqrt(avg(error * error)) AS rmse_m",
    )
    return aggregate_with_medians(
        errors,
        ["class", "branch", "band_m"],
        agg_exprs,
        {"median_rel_error": "rel_error"},
    )


def camera_profiles(clean: DataFrame) -> DataFrame:
    """Compute frame and object counts, field of view and distance bias, grouped by image size and intrinsics."""
    camera_keys = ["image_width", "image_height", "fx", "fy", "cx", "cy"]
    rows = clean.selectExpr(
        *camera_keys,
        f"class = '{EMPTY_CLASS}' AS is_empty",
        f"coalesce({OBJECT_IDX}, 0) = 0 AS opens_frame",
        "if(fx > 0 AND bbox_height > 0 AND true_depth_m > 0, fallback_distance_m / true_depth_m, NULL) AS depth_ratio",
    )
    agg_exprs = (
        "count_if(opens_frame) AS n_frames",
        "count_if(is_empty) AS n_empty_frames",
        "count_if(NOT is_empty) AS n_objects",
    )
    return aggregate_with_medians(
        rows, camera_keys, agg_exprs, {"median_depth_ratio": "depth_ratio"}
    ).selectExpr(
        "* EXCEPT (median_depth_ratio)",
        "if(fx > 0, degrees(2 * atan(image_width / (2 * fx))), NULL) AS horizontal_fov_deg",
        "median_depth_ratio",
    )


def box_position_heatmap(clean: DataFrame, grid_size: int = 16) -> DataFrame:
    """Bin box centres into a square grid over the image and return the count, share and mean size by class and cell."""
    boxes = label_coordinates(encode_classes(clean, CLASS_IDS))
    cell_keys = exprs(
        *(
            f"int(least({grid_size - 1}, floor({grid_size} * {axis}c))) AS cell_{axis}"
            for axis in "xy"
        )
    )
    grid = boxes.groupBy("class_id", *cell_keys).agg(
        *exprs("count(*) AS n_objects", "avg(w) AS mean_w", "avg(h) AS mean_h")
    )
    share_expr = "n_objects / sum(n_objects) OVER (PARTITION BY class_id) AS share"
    return grid.selectExpr(
        "class_id", "cell_x", "cell_y", "n_objects", share_expr, "mean_w", "mean_h"
    )


def frame_summaries(clean: DataFrame) -> DataFrame:
    """Return each frame's object count per class and its nearest road user. Ties are broken by label file order."""
    nearest_expr = f"min(if(true_depth_m > 0, struct(true_distance_m, {OBJECT_IDX}, record_id, class), NULL)) AS nearest"
    count_exprs = (
        f"count_if(class = '{name}') AS n_{name.lower()}s" for name in CLASS_IDS
    )
    return (
        clean.groupBy("image_id", "file_name")
        .agg(*exprs(*count_exprs, nearest_expr))
        .selectExpr(
            "* EXCEPT (image_id, nearest)",
            "nearest.record_id AS nearest_record_id",
            "nearest.class AS nearest_class",
            "nearest.true_distance_m AS nearest_distance_m",
        )
    )


def approx_feature_quantiles(clean: DataFrame, accuracy: int = 2500) -> DataFrame:
    """Estimate quantiles of the box and distance features per class, with a relative rank error of ``1 / accuracy``."""
    fractions = ", ".join(f"{pct / 100}D" for pct in QUANTILE_PCTS)
    agg_exprs = (
        f"percentile_approx({name}, array({fractions}), {accuracy}) AS {name}"
        for name in QUANTILE_FEATURES
    )
    per_class = (
        object_rows(clean).groupBy("class").agg(*exprs("count(*) AS n", *agg_exprs))
    )
    return (
        per_class.unpivot(
            ["class", "n"], list(QUANTILE_FEATURES), "feature", "estimates"
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array{QUANTILE_PCTS}, estimates)) AS (pct, estimate)",
        )
        .select("class", "feature", "pct", "n", "estimate")
    )
