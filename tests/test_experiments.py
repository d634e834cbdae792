"""Tests for run artifacts, validation reports and the run catalog. The malformed files are synthetic."""

import json
from pathlib import Path

import pytest
from kerbsight.jobs.reports import ingest_prediction_files, write_validation_reports
from kerbsight.operators.experiments import artifacts, progress, reports
from kerbsight.plans.experiments import queries
from kerbsight.sources.folders import read_run_files, read_validation_folders
from tests.builders import at, make_dataframe, run_files, training_log
from tests.support import rows


def test_timer_reset_starts_new_segment(spark):
    files_df = make_dataframe(
        spark,
        "run_files",
        run_files({"a/results.csv": training_log([0] * 4, [100, 190, 60, 130])}),
    )
    assert rows(
        progress.training_time(artifacts.training_epochs(files_df)).drop("run")
    ) == [
        (1, 1, 100, 100, 320),
        (2, 1, 90, 190, 320),
        (3, 2, 60, 250, 320),
        (4, 2, 70, 320, 320),
    ]


def test_macro_f1_averages_class_f1_and_duplicate_key_keeps_last_value(spark):
    per_class_json = json.dumps(
        {
            "precision": [1, 0.5],
            "recall": [0.5, 1],
            "f1_score": [2 / 3, 2 / 3],
            "ap": [0.5],
        }
    )
    report_json = (
        '{"metrics_global": {"recall": 0.1, "recall": 0.75}, "metrics_per_class": '
        + per_class_json
        + "}"
    )
    reports_df = reports.saved_reports(
        make_dataframe(spark, "run_files", run_files({"a/metrics.json": report_json}))
    )
    assert rows(
        reports.macro_metrics(reports_df), "metric", "macro_value", "agrees"
    ) == [
        ("f1_score", 2 / 3, None),
        ("map50", None, None),
        ("map50_95", None, None),
        ("precision", 0.75, None),
        ("recall", 0.75, True),
    ]
