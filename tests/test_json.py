"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

import pytest

from kerbsight.functions.json_values import with_json, with_json_array
from tests.support import rows


def parsed(spark, parse, json_strings):
    df = spark.createDataFrame(
        list(enumerate(json_strings)), "n INT, text STRING"
    ).coalesce(1)
    return [
        value
        for _, value in rows(
            parse(df, "text", "value").selectExpr("n", "to_json(value)")
        )
    ]


def test_accepts_only_a_single_valid_json_value(spark):
    valid = ['{"a":[1,null]}', "null", "7", '"text"', "[]"]
    malformed = [
        None,
        "",
        '{"a":1',
        '{"a":1} 2',
        "1,2",
        "1]",
        "{'a':1}",
        '{"a":NaN}',
        "[1,]",
        "01",
    ]
    assert parsed(spark, with_json, valid + malformed) == valid + [None] * len(
        malformed
    )


@pytest.mark.parametrize("parse", [with_json, with_json_array])
def test_duplicate_keys_keep_last_value(spark, parse):
    assert parsed(spark, parse, ['[{"a": 1, "a": 2}]']) == ['[{"a":2}]']
