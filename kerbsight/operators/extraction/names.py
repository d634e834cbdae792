"""Filter raw files by extension and derive ``image_id``, the join key for a frame's three files."""

from pyspark.sql import DataFrame


def _with_image_id(files: DataFrame) -> DataFrame:
    if "image_id" in files.columns:
        return files
    return files.selectExpr("*", "left(file_name, length(file_name) - 4) AS image_id")


def filter_image_files(files: DataFrame) -> DataFrame:
    """Return the ``*.png`` and ``*.jpg`` files with their ``image_id``. Matching is case-sensitive."""
    return _with_image_id(
        files.filter("endswith(file_name, '.png') OR endswith(file_name, '.jpg')")
    )


def filter_text_files(files: DataFrame) -> DataFrame:
    """Return the ``*.txt`` files with their ``image_id``. Matching is case-sensitive."""
    return _with_image_id(files.filter("endswith(file_name, '.txt')"))
