"""Build consensus detections by clustering overlapping boxes across all runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbsight.functions.columns import exprs
from kerbsight.limits import max_group_boxes
from kerbsight.operators.evaluation.linking import (
    cluster_across_tasks,
    cluster_within_lists,
)
from kerbsight.operators.evaluation.predictions import (
    LOG_BOX_STRUCT,
    CONFIDENT_SCORE,
    GEOMETRY,
    is_usable,
)
from kerbsight.operators.skew import CountedTable, find_hot_keys


def consensus_boxes(
    predictions: DataFrame, min_score: float = CONFIDENT_SCORE
) -> DataFrame:
    """Return one score-weighted mean box per cluster of overlapping boxes.

    ``n_runs`` counts the runs in the cluster, and ``n_scoring_runs`` counts all runs that scored the image.
    """
    boxes = predictions.selectExpr(
        "image_id", "run", f"if({is_usable(min_score)}, {LOG_BOX_STRUCT}, NULL) AS box"
    )
    hot_images = find_hot_keys(
        predictions, ["image_id"], max_group_boxes(predictions.sparkSession)
    )
    if not hot_images.size:
        return _aggregate_clusters(_cluster_within_tasks(boxes))
    non_skewed, skewed = (
        hot_images.join_to(boxes, ["image_id"], how)
        for how in ("left_anti", "left_semi")
    )
    scoring_runs = CountedTable.of(
        skewed.groupBy("image_id").agg(expr("count(DISTINCT run) AS n_scoring_runs"))
    )
    clustered = cluster_across_tasks(skewed.filter("box IS NOT NULL").distinct())
    return _aggregate_clusters(
        _cluster_within_tasks(non_skewed).unionByName(
            scoring_runs.join_to(clustered, ["image_id"])
        )
    )


def _aggregate_clusters(members: DataFrame) -> DataFrame:
    return members.groupBy(
        "first_pred_id", "image_id", expr("box.class_id AS class_id")
    ).agg(
        *exprs(
            "count(*) AS n_boxes",
            "count(DISTINCT run) AS n_runs",
            "max(n_scoring_runs) AS n_scoring_runs",
        ),
        *exprs(
            *(
                f"try_divide(sum(box.score * box.{name}), sum(box.score)) AS {name}"
                for name in GEOMETRY
            )
        ),
    )


def _cluster_within_tasks(boxes: DataFrame) -> DataFrame:
    agg_exprs = exprs(
        "collect_set(if(box IS NULL, NULL, struct(box, run))) AS members",
        "bigint(size(collect_set(run))) AS n_scoring_runs",
    )
    return cluster_within_lists(
        boxes.repartition("image_id").groupBy("image_id").agg(*agg_exprs),
        "first_pred_id",
    )
