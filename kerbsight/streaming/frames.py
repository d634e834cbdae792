"""Streaming jobs over a frame's image, label and calibration files, which may arrive in any order with any delay."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from kerbsight.functions.columns import exprs, union_all
from kerbsight.operators.extraction.calibration import INTRINSICS
from kerbsight.operators.extraction.clean import ParsedFiles, clean_rows, parse_files
from kerbsight.operators.extraction.names import filter_image_files, filter_text_files
from kerbsight.schemas import CLEAN_SCHEMA
from kerbsight.storage import checkpoint, join_path
from kerbsight.streaming.runner import TableMaintainer, start


class CleanTableStream:
    """Appends a frame's clean rows exactly once, after all three of its files have arrived.

    The first query parses each incoming file into the small ``arrivals`` table, so images are read only once and the
    quarantine also covers frames that never complete. The second query joins the valid arrivals on ``image_id``.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = str(output)

    def start(
        self,
        images: DataFrame,
        label_files: DataFrame,
        calib_files: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start both queries and return the second. Without an ``interval``, wait for the first to finish."""
        arrivals = _union_arrivals(parse_files(images, label_files, calib_files))
        parse_query = self._append(arrivals, "arrivals", interval)
        if interval is None:
            parse_query.awaitTermination()
        parsed = self.spark.readStream.schema(arrivals.schema).parquet(
            join_path(self.output, "arrivals")
        )
        return self._append(
            _completed_rows(parsed.filter("is_sound")), "clean", interval
        )

    def read(self) -> DataFrame:
        """Return the clean rows written so far. ``ready_at`` is the latest modification time of the frame's files."""
        return self.spark.read.schema(f"{CLEAN_SCHEMA}, ready_at TIMESTAMP").parquet(
            join_path(self.output, "clean")
        )

    def quarantine(self) -> DataFrame:
        """Return the unreadable and malformed files seen so far."""
        reader = self.spark.read.schema(
            "source STRING, file_name STRING, is_sound BOOLEAN"
        )
        return (
            reader.parquet(join_path(self.output, "arrivals"))
            .filter("NOT is_sound")
            .drop("is_sound")
        )

    def _append(
        self, rows: DataFrame, table: str, interval: str | None
    ) -> StreamingQuery:
        writer = rows.writeStream.format("parquet").option(
            "path", join_path(self.output, table)
        )
        return start(
            self.spark, writer, join_path(self.output, "checkpoints", table), interval
        )


def _union_arrivals(files: ParsedFiles) -> DataFrame:
    def tag_source(
        rows: DataFrame, source: str, is_valid_expr: str, *columns: str
    ) -> DataFrame:
        return rows.selectExpr(
            f"'{source}' AS source",
            "file_name",
            "image_id",
            "modified_at",
            f"{is_valid_expr} AS is_sound",
            *columns,
        )

    return union_all(
        [
            tag_source(
                files.images, "image", "readable", "image_width", "image_height"
            ),
            tag_source(files.labels, "label", "NOT malformed", "objects"),
            tag_source(files.cameras, "calib", "status != 'malformed'", *INTRINSICS),
        ]
    )


def _completed_rows(arrivals: DataFrame) -> DataFrame:
    def select_source(source: str, *columns: str) -> DataFrame:
        return arrivals.filter(f"source = '{source}'").selectExpr(
            "image_id", *columns, f"modified_at AS {source}_at"
        )

    frames = (
        select_source("image", "file_name", "image_width", "image_height")
        .join(select_source("calib", *INTRINSICS), "image_id")
        .join(select_source("label", "objects"), "image_id")
    )
    return clean_rows(
        frames, also=["greatest(image_at, calib_at, label_at) AS ready_at"]
    )


class OverdueFrames(TableMaintainer):
    """Maintains alerts for images with a late or missing label or calibration file. False alerts are retracted."""

    SCHEMA = (
        "file_name STRING, deadline TIMESTAMP, label_state STRING, calib_state STRING"
    )
    KEYS = ("file_name",)

    def start(
        self,
        images: DataFrame,
        label_files: DataFrame,
        calib_files: DataFrame,
        interval: str | None = None,
        grace_hours: int = 24,
    ) -> StreamingQuery:
        """Start the query. It reads only file names and modification times; the state is four timestamps per frame."""
        # A 24-hour interval would be added as a calendar day, whose length varies at daylight saving transitions.
        grace_micros = int(grace_hours) * 3_600_000_000
        arrivals = union_all(
            [
                filter_image_files(images).selectExpr(
                    "image_id", "modified_at", "right(file_name, 3) AS kind"
                ),
                filter_text_files(label_files).selectExpr(
                    "image_id", "modified_at", "'label' AS kind"
                ),
                filter_text_files(calib_files).selectExpr(
                    "image_id", "modified_at", "'calib' AS kind"
                ),
            ]
        )
        timestamp_exprs = (
            f"min(if(kind = '{kind}', modified_at, NULL)) AS {kind}_at"
            for kind in ("png", "jpg", "label", "calib")
        )
        state_exprs = (
            f"CASE WHEN {kind}_at IS NULL THEN 'missing' WHEN {kind}_at > deadline THEN 'late'"
            f" ELSE 'on_time' END AS {kind}_state"
            for kind in ("label", "calib")
        )
        image_states = (
            arrivals.groupBy("image_id")
            .agg(*exprs(*timestamp_exprs))
            .selectExpr(
                "*", "stack(2, '.png', png_at, '.jpg', jpg_at) AS (ending, image_at)"
            )
            .selectExpr(
                "*",
                f"timestamp_micros(unix_micros(image_at) + {grace_micros}L) AS deadline",
            )
            .filter("image_at IS NOT NULL")
            .selectExpr(
                "concat(image_id, ending) AS file_name", "deadline", *state_exprs
            )
        )
        return self._start(image_states, self._store, interval)

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return the alerts with a deadline before ``as_of``, or all alerts if it is omitted."""
        alerts = self.table.read()
        return alerts if as_of is None else alerts.filter(col("deadline") < lit(as_of))

    def _store(self, image_states: DataFrame, batch_id: int) -> None:
        image_states = checkpoint(image_states)
        self.table.upsert(
            image_states.filter("label_state != 'on_time' OR calib_state != 'on_time'"),
            batch_id,
            touched=image_states,
        )
