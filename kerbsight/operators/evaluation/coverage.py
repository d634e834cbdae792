"""Estimate the number of distinct images in which each class is detected, using mergeable daily sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from kerbsight.functions.columns import exprs
from kerbsight.operators.evaluation.predictions import CONFIDENT_SCORE, is_usable

# 2**14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400)))"


def daily_coverage(
    predictions: DataFrame, min_score: float = CONFIDENT_SCORE
) -> DataFrame:
    """Return the exact box count and a HyperLogLog sketch of image ids for each UTC day and class."""
    boxes = predictions.filter(is_usable(min_score)).selectExpr(
        "pred_id",
        f"{_UTC_DAY} AS scored_day",
        "category_id AS class_id",
        "xxhash64(image_id) AS image_key",
    )
    return (
        boxes.distinct()
        .groupBy("scored_day", "class_id")
        .agg(
            expr("count(*) AS n_predictions"),
            hll_sketch_agg("image_key", _SKETCH_BITS).alias("images"),
        )
    )


def coverage_totals(daily: DataFrame) -> DataFrame:
    """Merge :func:`daily_coverage` rows per day and class, over ``ALL`` days, over all classes (-1), and overall."""
    merged = daily.cube("scored_day", "class_id").agg(
        *exprs(
            "sum(n_predictions) AS n_predictions",
            "hll_sketch_estimate(hll_union_agg(images)) AS n_images",
        )
    )
    return merged.selectExpr(
        "coalesce(string(scored_day), 'ALL') AS scored_day",
        "coalesce(class_id, -1) AS class_id",
        "n_predictions",
        "n_images",
    )
