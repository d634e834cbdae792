"""Tests for extraction from on-disk directories against hand-computed values. The corrupt files are synthetic."""

import tracemalloc

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from kerbsight.jobs.extract import InvalidInputError, RawInputs, extract
from kerbsight.operators.extraction.clean import clean_objects, empty_frames
from kerbsight.operators.extraction.images import image_dimensions
from kerbsight.operators.extraction.labels import (
    malformed_files,
    parse_labels,
    valid_objects,
)
from kerbsight.schemas import CLEAN_COLUMNS
from kerbsight.sources.clean import read_clean
from kerbsight.sources.folders import read_images, read_text_files
from kerbsight.storage import FileClient
from tests.builders import (
    jpeg,
    label,
    png,
    jpeg_segment,
    write_street_folders,
    write_folder,
)
from tests.support import rows


def test_extract_returns_expected_rows(spark, tmp_path):
    result = extract(
        RawInputs.at(spark, *write_street_folders(tmp_path)), str(tmp_path / "out")
    )

    assert (result.images_found, result.rows_written, result.clean.columns) == (
        6,
        6,
        CLEAN_COLUMNS,
    )
    nulls = (None,) * 7
    assert rows(result.clean, "record_id", "class", *CLEAN_COLUMNS[8:19]) == [
        ("000001_0", "Car", 200, 100, 200, 100, 0.2, 0.25, 2, 20000, 12, 13, 10.5),
        ("000001_1", "Van", 100, 100, 450, 150, 0.1, 0.25, 1, 10000, 20, 20, 11.9),
        ("000001_2", "Pedestrian", 200, 0, 1050, 200, 0.2, 0, 2e8, 0, 6, 7, 1e6),
        ("000002_0", "Cyclist", 50, 100, 35, 70, 0.05, 0.25, 0.5, 5000, 2, 3, 4),
        ("000003_empty", "None", *nulls, 0, None, None, None),
        ("000004_empty", "None", *nulls, 0, None, None, None),
    ]
    assert set(rows(empty_frames(result.clean), "fx", "fy", "cx", "cy")) == {
        (700, 710, 500, 200)
    }


def test_image_dimensions_detects_format_from_content_and_ignores_thumbnails(
    spark, tmp_path
):
    metadata = jpeg_segment(0xE1, jpeg(16, 9)) + jpeg_segment(0xE2, bytes(65_000)) * 3
    shards = [
        write_folder(
            tmp_path / "one",
            {"a.png": jpeg(640, 480, metadata, code=0xC2), "b.jpg": png(7, 9)},
        ),
        write_folder(
            tmp_path / "two",
            {"c.png": b"", "d.jpg": jpeg(before=metadata)[:70_000], "e.jpeg": jpeg()},
        ),
    ]
    assert rows(image_dimensions(read_images(spark, shards))) == [
        ("a.png", "a", "jpeg", 640, 480, True),
        ("b.jpg", "b", "png", 7, 9, True),
        ("c.png", "c", None, None, None, False),
        ("d.jpg", "d", None, None, None, False),
    ]


def test_manifest_read_matches_directory_read(spark, tmp_path):
    labels_dir = write_folder(
        tmp_path / "labels", {"a b.txt": label(), "empty.txt": "", "other.bak": "x"}
    )
    manifest = "".join(
        f"{labels_dir}/{name}\n"
        for name in ("a b.txt", "empty.txt", "empty.txt", "other.bak")
    )
    (tmp_path / "labels.list").write_text(manifest)
    manifest_files_df = read_text_files(spark, tmp_path / "labels.list")
    assert rows(manifest_files_df, "file_name", "content") == [
        ("a b.txt", label()),
        ("empty.txt", ""),
    ]
    assert rows(manifest_files_df) == rows(read_text_files(spark, labels_dir))


def test_local_directory_listing_uses_bounded_memory(tmp_path):
    write_folder(tmp_path, {f"{i}.txt": "" for i in range(5000)})
    tracemalloc.start()
    n_files = sum(entry.is_file for entry in FileClient().entries(str(tmp_path)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_files == 5000 and peak_bytes < 100_000


def test_strict_mode_reports_error_and_preserves_existing_output(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    extract(
        RawInputs.at(spark, *write_street_folders(tmp_path)), output_dir, strict=True
    )
    bad_inputs = RawInputs.at(
        spark,
        *write_street_folders(
            tmp_path, **{"000001": label() + label(box=(1, 2, 3, "4f"))}
        ),
    )
    with pytest.raises(
        InvalidInputError, match=r"bad_number in label file 000001\.txt, line 2"
    ):
        extract(bad_inputs, output_dir, strict=True)
    assert read_clean(spark, f"{output_dir}/clean").count() == 6

    lenient_result = extract(bad_inputs, output_dir, single_file=True)
    assert rows(lenient_result.quarantine) == [
        ("label", "000001.txt", 1, "bad_number", "4f")
    ]
    assert lenient_result.rows_written == 3
    assert len(list((tmp_path / "out/clean").glob("*.parquet"))) == 1


def test_read_clean_converts_pandas_nan_to_null(spark, tmp_path):
    clean_df = clean_objects(*RawInputs.at(spark, *write_street_folders(tmp_path)))
    clean_df.fillna(float("nan"), CLEAN_COLUMNS[6:]).write.parquet(
        str(tmp_path / "with_nan")
    )
    assert rows(read_clean(spark, tmp_path / "with_nan")) == rows(clean_df)


def test_missing_input_or_schema_mismatch_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_text_files(spark, str(tmp_path / "absent"))
    with pytest.raises(AnalysisException):
        read_clean(spark, tmp_path / "absent")
    pd.DataFrame({"record_id": ["x"]}).to_parquet(tmp_path / "other.parquet")
    with pytest.raises(ValueError, match="lacks image_id"):
        read_clean(spark, tmp_path / "other.parquet")
