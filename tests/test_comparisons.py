"""Tests for run comparison queries against hand-computed results for a synthetic study."""

import pytest

from kerbsight.plans.experiments import queries
from tests.builders import report, run_files, training_log, write_tables
from tests.support import rows


def make_per_class_metrics(class_names: list[str], ap: list, recall: list) -> dict:
    default_metrics = dict.fromkeys(
        ("precision", "f1_score", "ap50"), [0.5] * len(class_names)
    )
    return {
        "class_names": dict(enumerate(class_names)),
        "ap": ap,
        "recall": recall,
        **default_metrics,
    }


FILES = {
    "short/val/metrics.json": report(
        0.5, 0.75, **make_per_class_metrics(["Car", "Van"], [0.75, 0.25], [0.5, 0.5])
    ),
    "short/train/results.csv": training_log([0.25, 0.5]),
    "short/train/args.yaml": "epochs: 2\ndevice: '0'\namp: true\n",
    "long/val/metrics.json": report(
        0.75,
        0.875,
        **make_per_class_metrics(["Truck", "Car"], [0.625, 0.875], [1, 0.25])
    ),
    "long/train/results.csv": training_log([0.5] * 6),
    "long/train/args.yaml": "epochs: 100\ndevice: 0\n",
    "tied/val/metrics.json": report(0.75),
    "tuned/val/metrics.json": report(0.625, 0.5),
    "tuned/train/results.csv": training_log([0.5] * 3, [40, 90, 30]),
    "tuned/train/args.yaml": "model: long/weights/best.pt\nfreeze: 10\n",
}
EXPERIMENTS = [
    *[(1, "epoch_ablation", "short", "baseline", "small")] * 2,
    (1, "epoch_ablation", "long", "variant", "large"),
    (1, "epoch_ablation", "lost", "variant", None),
    (2, "transfer", "long", "baseline", "large"),
    (2, "transfer", "tuned", "variant", "large"),
    (3, "architecture", "short", "variant", "small"),
    (3, "architecture", "long", "variant", "large"),
    (3, "architecture", "tied", "variant", "unknown"),
    (3, "architecture", "lost", "variant", None),
]


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    specs = [("small", "f", 10, 1.5), ("large", "f", 90, 8.0)]
    data_dir = tmp_path_factory.mktemp("study")
    return write_tables(
        data_dir,
        run_files=run_files(FILES),
        experiment_runs=EXPERIMENTS,
        model_specs=specs,
    )


def test_epoch_ablation_counts_logged_epochs(spark, study):
    assert rows(queries.epoch_ablation(spark, study)) == [
        (1, "short", "long", 2, 6, 0.5, 0.75, 0.75, 0.875, 0.25, 0.125, 0.0625),
        (1, "short", "lost", 2, 0, 0.5, None, 0.75, None, None, None, None),
    ]


def test_transfer_comparison_sums_training_time_across_timer_resets(spark, study):
    assert rows(queries.transfer_comparison(spark, study)) == [
        (
            2,
            "long",
            "tuned",
            "long/weights/best.pt",
            "10",
            0.75,
            0.625,
            0.875,
            0.5,
            -0.125,
            -0.375,
            600,
            120,
        )
    ]


def test_leaderboard_gives_tied_runs_the_same_rank(spark, study):
    columns = (
        "run",
        "params",
        "gflops",
        "map50_95",
        "place",
        "gap_to_best",
        "is_winner",
    )
    assert rows(queries.model_leaderboard(spark, study), *columns) == [
        ("long", 90, 8, 0.75, 1, 0, True),
        ("lost", None, None, None, None, None, False),
        ("short", 10, 1.5, 0.5, 3, 0.25, False),
        ("tied", None, None, 0.75, 1, 0, True),
    ]


def test_hyperparameter_diff_ignores_quotes_and_flags_missing_values(spark, study):
    assert rows(
        queries.hyperparameter_diff(spark, study).filter("experiment_id = 1")
    ) == [
        (1, "amp", 2, 1, ["true"], False),
        (1, "device", 2, 0, ["0"], True),
        (1, "epochs", 2, 0, ["100", "2"], False),
    ]


def test_classes_are_compared_by_name(spark, study):
    assert rows(queries.class_deltas(spark, study)) == [
        (1, "short", "long", "Car", 0.75, 0.875, 0.125, -0.25, 0),
        (1, "short", "long", "Truck", None, 0.625, None, None, None),
        (1, "short", "long", "Van", 0.25, None, None, None, None),
    ]
