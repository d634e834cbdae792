"""Test helpers for running SQL in DuckDB and comparing tables regardless of row order."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from kerbsight import schemas
from kerbsight.limits import MAX_BROADCAST_ROWS, MAX_GROUP_BOXES, MAX_WINDOW_ROWS


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in schemas.TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    records = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort a table by its non-nested columns.

    Doubles are compared last, at float32 precision, so that rounding error in a sum does not change the row order.
    """
    flat_columns = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    sort_keys = [column for column in flat_columns if column.type != pa.float64()]
    sort_keys += [
        column.cast(pa.float32(), safe=False)
        for column in flat_columns
        if column.type == pa.float64()
    ]
    key_table = pa.table({str(position): key for position, key in enumerate(sort_keys)})
    return table.take(
        pc.sort_indices(
            key_table, [(name, "ascending") for name in key_table.column_names]
        )
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.type == pa.float64():
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.cast(actual_col.type).to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                equal_nan=True,
            )
            matches = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ],
                bool,
            )
        first_mismatch = np.flatnonzero(~matches)[:1]
        assert matches.all(), (
            name,
            int((~matches).sum()),
            actual.take(first_mismatch).to_pylist(),
            expected.take(first_mismatch).to_pylist(),
        )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_skew_thresholds(
    spark: SparkSession,
    boxes: int = 25,
    window_rows: int = 30,
    broadcast_rows: int = 1000,
):
    """Temporarily lower the thresholds so that test-sized groups trigger the skew-handling plans."""
    return settings(
        spark,
        {
            MAX_GROUP_BOXES: boxes,
            MAX_WINDOW_ROWS: window_rows,
            MAX_BROADCAST_ROWS: broadcast_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 5,
        },
    )
