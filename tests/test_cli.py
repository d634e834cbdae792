"""End-to-end CLI tests, from raw input folders to a refreshed dataset and a report."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbsight.cli import build_parser, main
from kerbsight.plans.catalog import all_queries
from tests.builders import (
    arrow_table,
    at,
    label,
    prediction,
    write_street_folders,
    training_log,
    write_folder,
    write_tables,
)
from tests.support import rows


def run(*words: str, **options) -> None:
    main(
        [
            *words,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name.replace('_', '-')}", str(value))
            ),
        ]
    )


def test_extract_export_merge_and_refresh(spark, tmp_path, caplog, capsys):
    images, labels, calibration = write_street_folders(tmp_path)
    output_dir = tmp_path / "out"
    dataset_dir = tmp_path / "dataset"
    data_dir = write_tables(
        tmp_path / "data", label_revisions=[(1, "000003.txt", at(10**6), at(), label())]
    )
    with caplog.at_level(logging.INFO, "kerbsight"):
        run(
            "extract",
            images=images,
            labels=labels,
            calibration=calibration,
            output=output_dir,
        )
        run("export", clean=output_dir / "clean", images=images, dataset=dataset_dir)
    assert (
        "Found 6 images and wrote 6 clean rows" in caplog.text
        and "Loaded 3 labels" in caplog.text
    )

    run(
        "merge-revisions",
        extraction=output_dir,
        revisions=f"{data_dir}/label_revisions.parquet",
        labels=labels,
        calibration=calibration,
    )
    run("refresh", extraction=output_dir, images=images, dataset=dataset_dir)
    assert "add|    1|" in capsys.readouterr().out
    assert len(list(dataset_dir.rglob("000003.*"))) == 2


def test_prepare_reads_classes_from_config(spark, tmp_path):
    raw_inputs = dict(
        zip(
            ("images", "labels", "calibration"),
            write_street_folders(tmp_path),
            strict=True,
        )
    )
    config_dir = write_folder(tmp_path / "configs", {"vans.yaml": "names:\n  0: Van\n"})
    with pytest.raises(SystemExit, match=r"no config main\.yaml"):
        run("prepare", **raw_inputs, configs=config_dir, output=tmp_path / "out")
    run(
        "prepare",
        **raw_inputs,
        configs=config_dir,
        config_name="vans.yaml",
        output=tmp_path / "out",
    )
    assert [path.read_text() for path in (tmp_path / "out").rglob("*.txt")] == [
        "0 0.450000 0.375000 0.100000 0.250000\n"
    ]


def test_extract_accepts_multiple_input_folders():
    argv = "extract --images a b --labels c.list --calibration d.parquet --output e".split()
    args = build_parser().parse_args(argv)
    assert (args.images, args.labels, args.calibration) == (
        ["a", "b"],
        "c.list",
        "d.parquet",
    )


def test_ingested_results_can_be_queried(spark, tmp_path):
    run(
        "ingest-runs",
        results=write_folder(
            tmp_path / "results", {"a/results.csv": training_log([0.5, 0.25])}
        ),
        data=tmp_path,
    )
    run("query", "best_epochs", data=tmp_path, output=tmp_path / "out")
    assert rows(
        spark.read.parquet(str(tmp_path / "out/result")), "run", "best_epoch"
    ) == [("a", 1)]


def test_stream_terminates_after_processing_available_data(spark, tmp_path):
    (tmp_path / "label_revisions.parquet").mkdir()
    pq.write_table(
        arrow_table("label_revisions", [(1, "a.txt", at(), at(), "")]),
        tmp_path / "label_revisions.parquet/0.parquet",
    )
    run("stream", "label_revisions", data=tmp_path, output=tmp_path / "out")
    assert len(list((tmp_path / "out/table/_commits").iterdir())) == 1


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in all_queries().items()
    )
