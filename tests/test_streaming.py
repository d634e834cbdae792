"""Tests for streaming jobs on late, duplicate and out-of-order data. Each batch restarts the job from its checkpoint."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbsight.operators.evaluation.curves import precision_recall_f1
from kerbsight.streaming.evaluation import LiveEvaluation
from kerbsight.streaming.experiments import ExperimentLeaders
from kerbsight.streaming.frames import OverdueFrames
from kerbsight.streaming.predictions import HourlyPredictions
from kerbsight.streaming.runner import read_stream
from tests.builders import arrow_table, at, make_dataframe, label, prediction, report
from tests.support import rows, settings

RAW_TABLES = ("image_files", "label_files", "calib_files")


class StreamingJobHarness:
    """Writes batches to a streaming job's input directories and runs it until all available data is processed."""

    def __init__(self, spark, folder: Path, job_cls, tables, *static_inputs, **options):
        self.folder = folder
        self.tables = tables
        self.fixed = static_inputs
        self.options = options
        self.spark = spark
        self.job = job_cls(spark, str(folder / "out"))
        for table in tables:
            (folder / table).mkdir()

    def deliver(self, **batches: list[tuple]):
        for table, batch in batches.items():
            pq.write_table(
                arrow_table(table, batch),
                self.folder / table / f"{uuid.uuid4().hex}.parquet",
            )
        streams = (
            read_stream(self.spark, self.folder / table, table) for table in self.tables
        )
        self.query = self.job.start(*streams, *self.fixed, **self.options)
        self.query.awaitTermination()
        return self.job.read()


def test_alerts_are_updated_when_late_file_arrives(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, OverdueFrames, RAW_TABLES)
    images = [
        ("a.png", at(0), None, b""),
        ("a.jpg", at(10), None, b""),
        ("b.png", at(0), None, b""),
        ("c.PNG", at(0), None, b""),
    ]
    alerts_df = harness.deliver(
        image_files=images, calib_files=[("a.txt", at(-5), ""), ("z.txt", at(), "")]
    )
    assert alerts_df.count() == 3
    assert rows(harness.job.read(as_of=at(30)), "file_name") == [("a.png",), ("b.png",)]

    alerts_df = harness.deliver(
        label_files=[("a.txt", at(34), ""), ("b.TXT", at(), "")]
    )
    assert rows(alerts_df.drop("deadline")) == [
        ("a.png", "late", "on_time"),
        ("b.png", "missing", "missing"),
    ]


def test_deadline_is_24_hours_across_dst_transition(spark, tmp_path):
    noon_before_dst_change = 7 * 24 + 17
    labels_at_deadline = [("a.txt", at(noon_before_dst_change + 24), "")]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        alerts_df = StreamingJobHarness(
            spark, tmp_path, OverdueFrames, RAW_TABLES
        ).deliver(
            image_files=[("a.png", at(noon_before_dst_change), None, b"")],
            label_files=labels_at_deadline,
        )
        (alert,) = alerts_df.toArrow().to_pylist()
    assert tuple(alert.values()) == (
        "a.png",
        at(noon_before_dst_change + 24),
        "on_time",
        "missing",
    )


@pytest.mark.parametrize(
    ("watermark", "first_hour"),
    [(None, (3, 2, 0.375, 0.75)), ("2 hours", (2, 1, 0.1875, 0.25))],
)
def test_late_rows_update_event_time_window_unless_dropped_by_watermark(
    spark, tmp_path, watermark, first_hour
):
    box = (0, 0, 1, 1)
    harness = StreamingJobHarness(
        spark, tmp_path, HourlyPredictions, ["predictions"], watermark=watermark
    )
    first_batch = [
        prediction(1, box, 0.25),
        prediction(2, box, 0.125, hour=0.99),
        prediction(3, box, 1.0, hour=50),
        prediction(4, box, 2.0),
    ]
    harness.deliver(predictions=first_batch)
    windows = (
        harness.deliver(predictions=[*first_batch, prediction(5, box, 0.75, hour=0.5)])
        .orderBy("window_start")
        .toArrow()
    )
    assert [tuple(row.values()) for row in windows.to_pylist()] == [
        ("run", 0, at(0), *first_hour),
        ("run", 0, at(50), 1, 1, 1, 1),
    ]


def test_live_evaluation_updates_state_only_for_scenes_in_batch(spark, tmp_path):
    labels_df = make_dataframe(
        spark,
        "label_files",
        [(f"{i}.txt", at(), label(box=(0, 0, 10, 10))) for i in range(200)],
    )
    harness = StreamingJobHarness(
        spark, tmp_path, LiveEvaluation, ["predictions"], labels_df
    )
    harness.deliver(
        predictions=[
            prediction(i, (0, 0, 10, 10), 0.5, image_id=str(i % 200))
            for i in range(600)
        ]
    )
    metrics_df = harness.deliver(
        predictions=[prediction(600, (0, 0, 10, 9), 0.9, image_id="7")]
    )
    assert rows(metrics_df, "tp", "fp", "fn") == [(200, 401, 0)]
    assert [
        state["numRowsUpdated"]
        for state in harness.query.lastProgress["stateOperators"]
    ] == [1, 1]


def test_scene_state_is_sharded_and_restored_after_restart(spark, tmp_path):
    two_cars = label(box=(0, 0, 10, 10)) + label(box=(2, 0, 12, 10))
    labels_df = make_dataframe(
        spark, "label_files", [(f"{i}.txt", at(), two_cars) for i in range(300)]
    )
    harness = StreamingJobHarness(
        spark, tmp_path, LiveEvaluation, ["predictions"], labels_df, n_shards=4
    )
    harness.deliver(
        predictions=[
            prediction(i, (0, 0, 10, 10), 0.5, image_id=str(i)) for i in range(300)
        ]
    )
    assert [
        state["numRowsUpdated"]
        for state in harness.query.lastProgress["stateOperators"]
    ] == [4, 300]

    # The higher-scoring box can only match the first car, so the earlier box is rematched to the second.
    harness.options["n_shards"] = 9
    metrics_df = harness.deliver(
        predictions=[
            prediction(300 + i, (-3, 0, 10, 10), 0.9, image_id=str(i))
            for i in range(100)
        ]
    )
    assert rows(metrics_df, "tp", "fp", "fn") == [(400, 0, 200)]


def test_leader_is_demoted_when_higher_priority_report_is_worse_or_malformed(
    spark, tmp_path
):
    runs = [(1, "sweep", run, "variant", None) for run in "abb"] + [
        (2, "sweep", "c", "baseline", None)
    ]
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        ExperimentLeaders,
        ["run_files"],
        make_dataframe(spark, "experiment_runs", runs),
    )

    def process_batch(files: dict[str, str]) -> list[tuple]:
        return rows(
            harness.deliver(
                run_files=[(path, at(), text) for path, text in files.items()]
            )
        )

    first_batch = {
        "a/old/metrics.json": report(0.75),
        "b/metrics.json": report(0.5),
        "c/metrics.txt": report(0.5),
    }
    assert process_batch(first_batch) == [
        (1, 2, "a", 0.75, "b", 0.25),
        (2, 1, "c", 0.5, None, None),
    ]
    second_batch = {
        "a/metrics.json": report(0.125),
        "b/metrics.txt": report(0.9),
        "c/metrics.json": "{",
    }
    assert process_batch(second_batch) == [(1, 2, "b", 0.5, "a", 0.375)]
