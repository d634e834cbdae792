"""Size thresholds above which a group's work is split across multiple tasks.

The thresholds only select between exact execution plans and never affect results.
"""

from pyspark.sql import SparkSession

MAX_GROUP_BOXES = "spark.kerbsight.maxGroupBoxes"
MAX_WINDOW_ROWS = "spark.kerbsight.maxWindowRows"
MAX_BROADCAST_ROWS = "spark.kerbsight.maxBroadcastRows"
ROWS_PER_TASK = "spark.kerbsight.rowsPerTask"


def max_group_boxes(spark: SparkSession) -> int:
    """Return the maximum number of boxes to collect into one array and compare in a single task."""
    return int(spark.conf.get(MAX_GROUP_BOXES, "50000"))


def max_window_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to rank in a single window partition."""
    return int(spark.conf.get(MAX_WINDOW_ROWS, "500000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target average row count per aggregation or sort task, across all of its groups."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))
