"""Streaming aggregations over the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from kerbsight.functions.columns import exprs
from kerbsight.operators.evaluation.curves import RUN_CLASS_KEYS
from kerbsight.operators.evaluation.predictions import CONFIDENT_SCORE, is_usable
from kerbsight.streaming.runner import TableMaintainer


class HourlyPredictions(TableMaintainer):
    """Maintains box counts and confidence statistics per run, class and UTC hour of ``scored_at``."""

    SCHEMA = (
        "run STRING, class_id INT, window_start TIMESTAMP, n_predictions BIGINT, n_confident BIGINT, "
        "mean_score DOUBLE, max_score DOUBLE"
    )
    KEYS = ("run", "class_id", "window_start")

    def start(
        self,
        predictions: DataFrame,
        interval: str | None = None,
        watermark: str | None = None,
    ) -> StreamingQuery:
        """Start the query. A ``watermark``, such as ``"3 days"``, bounds the state but may drop rows arriving later."""
        boxes = predictions.filter(is_usable()).selectExpr(
            "pred_id", "run", "category_id AS class_id", "score", "scored_at"
        )
        if watermark:
            boxes = boxes.withWatermark("scored_at", watermark)
        aggregations = exprs(
            "count(*) AS n_predictions",
            f"count_if(score >= {CONFIDENT_SCORE}D) AS n_confident",
            "avg(score) AS mean_score",
            "max(score) AS max_score",
        )
        hourly_stats = (
            boxes.dropDuplicates(["pred_id", "scored_at"])
            .groupBy(*RUN_CLASS_KEYS, window("scored_at", "1 hour"))
            .agg(*aggregations)
        )
        return self._start(
            hourly_stats.withColumn("window_start", col("window.start")).drop("window"),
            self.table.upsert,
            interval,
        )
