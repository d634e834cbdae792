"""Read the inputs in a data folder from either Parquet tables or raw files."""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.sources import folders
from kerbsight.sources.tables import read_table, table_location
from kerbsight.storage import exists, join_path

_FOLDER_READERS = {
    "image_files": folders.read_images,
    "label_files": folders.read_text_files,
    "calib_files": folders.read_text_files,
    "dataset_configs": folders.read_dataset_configs,
    "run_files": folders.read_run_files,
    "validation_folders": folders.read_validation_folders,
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``. If it is missing, tables with a folder reader fall back to the ``<table>`` folder."""
    if table not in _FOLDER_READERS:
        return read_table(spark, data_dir, table)
    location = table_location(data_dir, table)
    return _FOLDER_READERS[table](
        spark, location if exists(spark, location) else join_path(data_dir, table)
    )
