"""Estimate an object's distance using only its bounding box and the camera intrinsics.

The functions expect cleaned objects with a ``split`` column. Models are fitted on ``train`` and evaluated on ``val``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from kerbsight.classes import CLASS_HEIGHTS_M, CLASS_IDS, DEFAULT_HEIGHT_M
from kerbsight.functions.columns import exprs, lookup, named_exprs
from kerbsight.models.linear import LinearModel, clamp_expr
from kerbsight.storage import checkpoint

_FIXED_HEIGHT = f"coalesce({lookup(CLASS_HEIGHTS_M, 'class')}, {DEFAULT_HEIGHT_M}D)"
_BELOW_HORIZON = "(bbox_top + bbox_height - cy)"

# The pinhole model estimates depth from an assumed height. These features predict its log ratio to the true distance.
FEATURES = {
    **{f"is_{name.lower()}": f"class = '{name}'" for name in CLASS_IDS},
    "log_ray_length": clamp_expr(
        f"ln(1 + pow((bbox_cx - cx) / fx, 2) + pow({_BELOW_HORIZON} / fx, 2)) / 2", 0, 1
    ),
    "cut_by_border": "bbox_top <= 1 OR bbox_top + bbox_height >= image_height - 1",
    "log_fallback": clamp_expr("ln(fallback_distance_m)", 0, 6),
    "log_pixel_aspect": clamp_expr("ln(fy / fx)", -1, 1),
    "share_below_horizon": clamp_expr(f"{_BELOW_HORIZON} / bbox_height", 0, 3),
    "log_box_aspect": clamp_expr("ln(aspect_ratio)", -3, 3),
}


def filter_measurable_objects(objects: DataFrame) -> DataFrame:
    """Keep objects with a positive focal length, bounding box size and ground-truth depth."""
    return objects.filter(
        "fx > 0 AND bbox_width > 0 AND bbox_height > 0 AND true_depth_m > 0"
    )


def _pinhole_terms(objects: DataFrame) -> DataFrame:
    train_val = filter_measurable_objects(objects).filter("split IN ('train', 'val')")
    return train_val.selectExpr(
        "class", "split", "fx / bbox_height AS per_metre", "true_distance_m AS distance"
    )


def _fit_heights(terms: DataFrame) -> DataFrame:
    height_expr = "try_divide(sum(per_metre * distance), sum(per_metre * per_metre)) AS fitted_height_m"
    return (
        terms.filter("split = 'train'")
        .groupBy("class")
        .agg(*exprs("count(*) AS n_train", height_expr))
    )


def class_heights(objects: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return ``height_m`` per class: the least-squares estimate if ``height_fitted``, otherwise the fixed height."""
    classes_df = objects.sparkSession.createDataFrame(
        pa.table({"class": pa.array(sorted(set(classes)), pa.string())})
    )
    return classes_df.join(
        _fit_heights(_pinhole_terms(objects)), "class", "left"
    ).selectExpr(
        "class",
        f"coalesce(fitted_height_m, {_FIXED_HEIGHT}) AS height_m",
        "fitted_height_m IS NOT NULL AS height_fitted",
    )


def fit_class_heights(objects: DataFrame) -> DataFrame:
    """Fit each class's pinhole height by least squares and report validation RMSE for the fitted and fixed heights."""
    terms = checkpoint(_pinhole_terms(objects))
    heights = _fit_heights(terms).withColumns(named_exprs(fixed_height_m=_FIXED_HEIGHT))
    rmse_exprs = (
        f"sqrt(avg(pow({kind}_height_m * per_metre - distance, 2))) AS {kind}_rmse_m"
        for kind in ("fitted", "fixed")
    )
    # The broadcast side has one row per class.
    val_metrics = (
        terms.filter("split = 'val'")
        .join(broadcast(heights), "class")
        .groupBy("class")
        .agg(*exprs("count(*) AS n_val", *rmse_exprs))
    )
    return heights.join(val_metrics, "class", "left").selectExpr(
        "class",
        "n_train",
        "coalesce(n_val, 0) AS n_val",
        "fitted_height_m",
        "fixed_height_m",
        "fitted_rmse_m",
        "fixed_rmse_m",
    )


def fit_distance_model(objects: DataFrame) -> LinearModel:
    """Fit a correction factor for the fallback distance. The factor is 1 if there are no training rows."""
    train = filter_measurable_objects(objects).filter("split = 'train'")
    return LinearModel.fit(
        train,
        FEATURES,
        clamp_expr("ln(try_divide(true_distance_m, fallback_distance_m))", -2, 2),
    )


def predict_distances(objects: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_distance_m``. Objects must have a positive focal length and bounding box area."""
    factor = f"exp({clamp_expr(model.prediction(FEATURES), -2, 2)})"
    return objects.withColumn(
        "predicted_distance_m", expr(f"fallback_distance_m * {factor}")
    )
