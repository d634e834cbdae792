"""Read image dimensions. This is the only extraction step that reads image bytes, and it runs before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbsight.functions.columns import eval_once
from kerbsight.functions.pictures import parse_image_header, read_image_file_header
from kerbsight.operators.extraction.names import filter_image_files

MEASURED_IMAGES_SCHEMA = (
    "file_name STRING, image_id STRING, image_format STRING, image_width BIGINT, image_height BIGINT, "
    "readable BOOLEAN, length BIGINT, modified_at TIMESTAMP"
)


def measure_images(images: DataFrame) -> DataFrame:
    """Return each image's format, dimensions and byte length, from a table with ``content`` or a listing with ``uri``.

    The format is detected from the content, not the file name. Unreadable images get a null format and dimensions.
    """
    image_files = filter_image_files(images)
    if "content" in images.columns:
        header = parse_image_header("content")
        length = expr("bigint(length(content)) AS length")
    else:
        header = read_image_file_header("uri")
        length = "length"
    metadata = image_files.select(
        "file_name", "image_id", "modified_at", length, header.alias("header")
    )
    return metadata.withColumn("header", expr(eval_once("header"))).selectExpr(
        "file_name",
        "image_id",
        "header.*",
        "header IS NOT NULL AS readable",
        "length",
        "modified_at",
    )


def image_dimensions(images: DataFrame) -> DataFrame:
    """Return each image's format, pixel dimensions and ``readable`` flag."""
    return measure_images(images).drop("length", "modified_at")
