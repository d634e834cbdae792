"""Predict how likely detectors are to miss an object, using only its label attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbsight.classes import CLASS_IDS
from kerbsight.functions.columns import exprs, named_exprs
from kerbsight.functions.text import to_number
from kerbsight.models.linear import clamp_expr, cross_val_predict
from kerbsight.operators.evaluation.matching import Matches

# Ground-truth fields required in addition to the class and box corners.
LABEL_FIELDS = ("loc_z", "truncation_token", "occlusion_token")

_LOG_HEIGHT = clamp_expr("ln(bbox_bottom - bbox_top)", 0, 7)
FEATURES = {
    **{
        f"is_{name.lower()}": f"class_id = {class_id}"
        for name, class_id in CLASS_IDS.items()
    },
    **{f"occlusion_{level}": f"occlusion <=> {level}" for level in (1, 2, 3)},
    "truncation": clamp_expr("truncation", 0, 1),
    "log_height": _LOG_HEIGHT,
    "log_height_squared": f"pow({_LOG_HEIGHT}, 2)",
    "log_width": clamp_expr("ln(bbox_right - bbox_left)", 0, 7),
    "no_area": "bbox_right <= bbox_left OR bbox_bottom <= bbox_top",
    "depth": clamp_expr("loc_z", 0, 100),
    "no_depth": "loc_z <= 0",
}


def predict_miss_risk(matches: Matches) -> DataFrame:
    """Estimate each object's ``miss_probability`` with a model fitted on other images.

    Also returns how many runs scored the object's image and how many missed the object. The model predicts the offset
    from 0.5, so the probability defaults to 0.5 when there is no training data.
    """
    objects = (
        matches.objects()
        .groupBy("image_id", "object_idx", "object")
        .agg(*exprs("count(*) AS n_runs", "count_if(box IS NULL) AS n_missed"))
        .selectExpr("* EXCEPT (object)", "object.*")
        .withColumns(
            named_exprs(
                truncation=to_number("truncation_token"),
                occlusion=to_number("occlusion_token"),
            )
        )
    )
    scored = cross_val_predict(
        objects,
        "image_id",
        FEATURES,
        "n_missed / n_runs - 0.5D",
        weight="n_runs",
        ridge=5e-4,
    )
    probability = expr(clamp_expr("0.5D + prediction", 0, 1)).alias("miss_probability")
    return scored.select(
        "image_id", "object_idx", "class_id", "n_runs", "n_missed", probability
    )
