"""Parse and validate the prediction log: raw detector output that may contain invalid and duplicate rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from kerbsight.classes import CLASS_IDS
from kerbsight.functions import json_values
from kerbsight.functions.columns import eval_all_once, exprs, eval_once, is_in
from kerbsight.functions.text import is_finite
from kerbsight.operators.extraction.names import filter_text_files

# Validation settings: minimum score, NMS IoU threshold in percent and maximum detections per image.
SCORE_FLOOR = 0.001
NMS_IOU_PCT = 70
MAX_DETECTIONS = 300
# The minimum score at which a deployed detector would report a box.
CONFIDENT_SCORE = 0.25

KNOWN_CLASS_IDS = tuple(CLASS_IDS.values())
GEOMETRY = ("bbox_left", "bbox_top", "bbox_width", "bbox_height")
BOX_FIELDS = ("pred_id", "class_id", *GEOMETRY, "score")
BOX_COLUMNS = ("pred_id", "run", "image_id", "class_id", *GEOMETRY, "score")

_IS_VALID_SCORE = "score >= 0 AND score <= 1"
_IS_VALID_BOX = " AND ".join(
    ["size(bbox) = 4", *(is_finite(f"get(bbox, {index})") for index in range(4))]
)
REJECTED_OUTCOMES = ("bad_class", "bad_score", "bad_box")

_LOG_GEOMETRY_EXPRS = ", ".join(
    f"get(bbox, {index}) AS {name}" for index, name in enumerate(GEOMETRY)
)
LOG_BOX_STRUCT = (
    f"struct(pred_id, category_id AS class_id, {_LOG_GEOMETRY_EXPRS}, score)"
)


def outcome(class_ids: Collection[int] = KNOWN_CLASS_IDS) -> str:
    """Build SQL to classify a log row as ``nothing_found``, one of :data:`REJECTED_OUTCOMES`, ``no_area`` or ``ok``."""
    return f"""CASE WHEN category_id IS NULL AND bbox IS NULL AND score IS NULL THEN 'nothing_found'
                    WHEN ({is_in("category_id", class_ids)}) IS NOT TRUE THEN 'bad_class'
                    WHEN ({_IS_VALID_SCORE}) IS NOT TRUE THEN 'bad_score'
                    WHEN ({_IS_VALID_BOX}) IS NOT TRUE THEN 'bad_box'
                    WHEN bbox[2] <= 0 OR bbox[3] <= 0 THEN 'no_area'
                    ELSE 'ok' END"""


def is_usable(
    min_score: float = 0.0, class_ids: Collection[int] = KNOWN_CLASS_IDS
) -> str:
    """Build a SQL predicate requiring a known class, four finite box values and a score in ``[min_score, 1]``."""
    is_known_class = is_in("category_id", class_ids)
    return f"({is_known_class} AND {_IS_VALID_SCORE} AND score >= {float(min_score)!r}D AND {_IS_VALID_BOX})"


def usable_boxes(predictions: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Return the deduplicated usable predictions as :data:`BOX_COLUMNS`."""
    usable = predictions.filter(is_usable(min_score)).selectExpr(
        "run", "image_id", f"{LOG_BOX_STRUCT} AS box"
    )
    return usable.select("run", "image_id", "box.*").select(*BOX_COLUMNS).distinct()


def rejected_predictions(
    predictions: DataFrame, class_ids: Collection[int] = KNOWN_CLASS_IDS
) -> DataFrame:
    """Return the invalid log rows, with the rejection reason in ``outcome``."""
    return predictions.withColumn("outcome", expr(outcome(class_ids))).filter(
        f"outcome IN {REJECTED_OUTCOMES}"
    )


def prediction_validation(predictions: DataFrame, label_files: DataFrame) -> DataFrame:
    """Count distinct predictions, duplicates and predictions on unlabelled images, per run and outcome."""
    deduped = predictions.groupBy(
        "pred_id", "run", "image_id", expr(f"{outcome()} AS outcome")
    ).count()
    scenes = deduped.groupBy("run", "image_id", "outcome").agg(
        *exprs("count(*) AS n", "sum(count - 1) AS repeats")
    )
    labelled_images = filter_text_files(label_files).selectExpr(
        "image_id", "true AS labelled"
    )
    return (
        scenes.join(labelled_images, "image_id", "left")
        .groupBy("run", "outcome")
        .agg(
            *exprs(
                "sum(n) AS n_predictions",
                "sum(repeats) AS n_repeats",
                "sum(if(labelled, 0, n)) AS n_unlabelled",
            )
        )
    )


def parse_prediction_files(
    validation_folders: DataFrame, id_digits: int = 8, class_offset: int = 0
) -> DataFrame:
    """Parse each ``predictions.json`` into one typed row per element, setting ``fault`` on invalid rows.

    A file that is not one complete JSON array yields a single row with a null ``position``. Integer image ids have
    lost their leading zeros, so they are padded to ``id_digits``. ``class_offset`` is the first class's category id.
    """
    items = (
        json_values.with_json_array(
            validation_folders.filter("predictions_text IS NOT NULL"),
            "predictions_text",
            "items",
        )
        .filter("items IS NULL OR size(items) > 0")
        .selectExpr("path", "posexplode_outer(items) AS (position, item)")
    )
    image, category, bbox, score = (
        json_values.member("item", key)
        for key in ("image_id", "category_id", "bbox", "score")
    )
    typed = items.selectExpr(
        "*", f"{eval_once(json_values.numbers(bbox))} AS bbox"
    ).selectExpr("*", f"{json_values.as_integer_string(image)} AS digits")
    padded_id = f"if(startswith(digits, '-'), NULL, lpad(digits, greatest({int(id_digits)}, length(digits)), '0'))"
    fields = (
        f"coalesce({json_values.string(image)}, {padded_id}) AS image_id",
        f"try_subtract(try_cast({json_values.as_integer_string(category)} AS INT), {int(class_offset)}) AS class_id",
        *(
            f"if(size(bbox) = 4, bbox[{index}], NULL) AS {name}"
            for index, name in enumerate(GEOMETRY)
        ),
        f"{json_values.as_double(score)} AS score",
    )
    boxes = typed.selectExpr("path", "position", "item", eval_all_once(*fields))
    has_null_field = " OR ".join(
        f"{name} IS NULL" for name in ("image_id", "class_id", *GEOMETRY, "score")
    )
    return boxes.selectExpr(
        "* EXCEPT (item)",
        f"CASE WHEN position IS NULL THEN 'broken_file' WHEN {has_null_field} THEN 'bad_element' END AS fault",
        f"if({has_null_field}, to_json(item), NULL) AS element",
    )


def invalid_elements(elements: DataFrame) -> DataFrame:
    return elements.filter("fault IS NOT NULL").select(
        "path", "position", "fault", "element"
    )


def numbered_file_boxes(elements: DataFrame) -> DataFrame:
    """Return the valid elements, numbered by ``det_no`` per file and image independently of input order."""
    score_window = Window.partitionBy("path", "image_id").orderBy(
        desc("score"), "class_id", *GEOMETRY
    )
    det_no = (row_number().over(score_window) - 1).alias("det_no")
    return elements.filter("fault IS NULL").select(
        "path", "image_id", det_no, "class_id", *GEOMETRY, "score"
    )


def as_prediction_log(file_boxes: DataFrame) -> DataFrame:
    """Convert :func:`numbered_file_boxes` output to log rows, one run per file. ``pred_id`` is unique per scene."""
    bbox = f"array({', '.join(GEOMETRY)}) AS bbox"
    return file_boxes.selectExpr(
        "bigint(det_no) AS pred_id",
        "path AS run",
        "image_id",
        "class_id AS category_id",
        bbox,
        "score",
    )
