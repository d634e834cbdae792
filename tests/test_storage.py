"""Tests for sinks and shared storage."""

import os
from types import SimpleNamespace

import pytest

from kerbsight.functions.text import sanitize_path_segment
from kerbsight.sinks.tables import write_table
from kerbsight.storage import exists, scratch_tables, shared_folder, split_uri
from tests.support import rows


def test_scratch_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(ConnectionError), scratch_tables(spark, "test") as materialize:
        (file_path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert exists(spark, file_path)
        raise ConnectionError
    assert not exists(spark, file_path) and exists(spark, shared_folder(spark))


def test_write_table_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "thesis.tex").write_text("precious")
    with pytest.raises(FileExistsError, match=r"thesis\.tex"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.tex").read_text() == "precious"


def test_sanitized_path_segments_are_unique_and_safe(spark):
    names = ["run_1.b", "", "..", "a/b", "a\\b", "a-b", "_hidden", "共有", "x" * 300]
    segments = [
        name
        for (name,) in spark.createDataFrame([(name,) for name in names], "n STRING")
        .selectExpr(sanitize_path_segment("n"))
        .collect()
    ]
    assert segments[0] == "run_1.b" and len(set(segments)) == len(names)
    assert all(
        name.isascii() and len(name) < 128 and "/" not in name and name[0] not in "._"
        for name in segments
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_split_uri_preserves_spaces_and_special_characters():
    assert split_uri("hdfs://namenode:8020/raw/a (2)#1.png") == (
        "hdfs://namenode:8020",
        "/raw/a (2)#1.png",
    )
    assert split_uri("file:/raw/a:b") == ("file:", "/raw/a:b")
    assert split_uri("/raw/a:b") == ("", "/raw/a:b")
