"""Builders for small synthetic test inputs: images, label lines, prediction rows and run files."""

from __future__ import annotations

import json
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbsight import schemas

CALIBRATION = "P0: 1 0 0 0 0 1 0 0 0 0 1 0\nP2: 700 0 500 45 0 710 200 0 0 0 1 0\n"


def at(hours: float = 0) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLES[table]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), schemas.TABLES[table])


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows as Parquet tables, and all other tables as empty. Requires an active Spark session."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in schemas.TABLES:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def write_folder(folder: Path, files: dict[str, bytes | str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def png(
    width: int = 1000,
    height: int = 400,
    trailing_bytes: bytes = b"\x08\x02\x00\x00\x00",
) -> bytes:
    return (
        b"\x89PNG\r\n\x1a\n"
        + struct.pack(">I4sII", 13, b"IHDR", width, height)
        + trailing_bytes
    )


def jpeg_segment(code: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, code, len(payload) + 2) + payload


def jpeg(
    width: int = 1000, height: int = 400, before: bytes = b"", code: int = 0xC0
) -> bytes:
    return (
        b"\xff\xd8"
        + before
        + jpeg_segment(code, struct.pack(">BHHB", 8, height, width, 3))
        + b"\xff\xd9"
    )


def label(
    class_name: str = "Car", box=(100, 50, 300, 150), location=(3, 4, 12), occlusion=0
) -> str:
    return (
        " ".join(
            map(str, [class_name, 0, occlusion, 0, *box, 1.5, 1.6, 4.0, *location, 0])
        )
        + "\n"
    )


def raw_tables(
    images: dict[str, bytes],
    labels: dict[str, str],
    calibration=None,
    removed_images=(),
) -> dict[str, list[tuple]]:
    """Build the rows of the three raw tables. By default, every label file gets a valid calibration file."""
    calibration = (
        dict.fromkeys(labels, CALIBRATION) if calibration is None else calibration
    )
    return {
        "image_files": [
            (name, at(), at(9) if name in removed_images else None, content)
            for name, content in images.items()
        ],
        "label_files": [(name, at(1), content) for name, content in labels.items()],
        "calib_files": [
            (name, at(2), content) for name, content in calibration.items()
        ],
    }


def prediction(
    pred_id: int,
    box,
    score,
    class_id=0,
    run: str = "run",
    image_id: str = "a",
    hour: float = 0,
) -> tuple:
    coords = (
        None
        if box is None
        else [None if value is None else float(value) for value in box]
    )
    return (pred_id, run, image_id, class_id, coords, score, at(hour))


def run_files(files: dict[str, str]) -> list[tuple]:
    return [
        (path, at(index), content)
        for index, (path, content) in enumerate(files.items())
    ]


def training_log(map_values: list, times: list | None = None) -> str:
    times = times or [100 * (epoch + 1) for epoch in range(len(map_values))]
    lines = (
        f"{epoch},{time},{value}"
        for epoch, (time, value) in enumerate(zip(times, map_values, strict=True), 1)
    )
    return "\n".join(["epoch,time,metrics/mAP50-95(B)", *lines, ""])


def report(map50_95, f1_score=0.5, /, **per_class) -> str:
    return json.dumps(
        {
            "metrics_global": {"mAP_0.5_0.95": map50_95, "f1_score": f1_score},
            "metrics_per_class": per_class,
        }
    )


STREET_LABELS = """Car 0 0 0 100 50 300 150 1.5 1.6 4.0 3 4 12 0
DontCare -1 -1 -10 x x x x -1 -1 -1 -1000 -1000 -1000 -10
Car 0 0 0 1 2 3
Van 0 0 0 400 100 500 200 2.0 1.9 5.0 0 0 20 0 0.99
Pedestrian 0 0 0 950 200 1150 200 1.7 0.6 0.8 2 3 6 0
"""


def write_street_folders(root, **extra_labels: str) -> tuple[str, str, str]:
    images = {f"00000{n}.png": png() for n in (1, 3, 4, 5, 6)} | {
        "000002.jpg": jpeg(),
        "nested/000007.png": png(),
    }
    labels = {
        "000001.txt": STREET_LABELS,
        "000002.txt": "Cyclist 0 0 0 10 20 60 120 1.7 0.6 1.8 1 2 2 0",
        "000003.txt": "",
        "000004.txt": label("Tram"),
        "000006.txt": label(),
        "000007.txt": label(),
        **{f"{name}.txt": content for name, content in extra_labels.items()},
    }
    calibration = {f"00000{n}.txt": CALIBRATION for n in (1, 3, 4, 5, 7)} | {
        "000002.txt": ""
    }
    return (
        write_folder(root / "raw images", images),
        write_folder(root / "labels", labels),
        write_folder(root / "calibration", calibration),
    )
