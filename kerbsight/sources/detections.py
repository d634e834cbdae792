"""Reader for the detections saved by an evaluation."""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.operators.evaluation.predictions import GEOMETRY, numbered_file_boxes

_RECORD_SCHEMA = "image_id STRING, category_id INT, bbox ARRAY<DOUBLE>, score DOUBLE"


def read_detections(spark: SparkSession, location: str) -> DataFrame:
    """Read JSON Lines detections for one or all runs as numbered boxes, with the source folder as ``path``."""
    records = spark.read.schema(_RECORD_SCHEMA).json(str(location), mode="FAILFAST")
    return numbered_file_boxes(
        records.selectExpr(
            r"regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), r'\Afile:|/[^/]*\z', '') AS path",
            "image_id",
            "category_id AS class_id",
            *(f"get(bbox, {index}) AS {name}" for index, name in enumerate(GEOMETRY)),
            "score",
            "NULL AS fault",
        )
    )
