"""Strictly typed access to semi-structured JSON using Spark's VARIANT type.

Unlike a struct schema, a variant has case-sensitive keys and distinguishes missing from null, and ``1`` from ``"1"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbsight.functions.columns import eval_once
from kerbsight.functions.text import finite_double, to_number


def _allow_duplicate_keys(rows: DataFrame) -> None:
    """Allow duplicate keys, keeping the last value. They are valid JSON, but Spark requires a session setting."""
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_json(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Parse ``text`` into the variant column ``name``, which is null unless the text is exactly one JSON value.

    Spark's parser ignores any content after the first value. To detect trailing content, the text is wrapped in an
    array with its checksum appended, and is accepted only if the second parsed element equals that checksum.
    """
    _allow_duplicate_keys(rows)
    checksum = f"string(xxhash64({text}))"
    wrapped = f"try_parse_json(concat('[', {text}, ',', {checksum}, ']'))"
    unwrapped = f"if(to_json(try_variant_get({name}, '$[1]')) = {checksum}, try_variant_get({name}, '$[0]'), NULL)"
    return rows.withColumn(name, expr(eval_once(wrapped))).withColumn(
        name, expr(eval_once(unwrapped))
    )


def with_json_array(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Like :func:`with_json`, but parse an array into one variant per element to avoid the variant size limit."""
    _allow_duplicate_keys(rows)
    checksum = f"concat('[', xxhash64({text}), ']')"
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    wrapped = f"from_json(concat('[', {text}, ',', {checksum}, ']'), 'ARRAY<ARRAY<VARIANT>>', {strict_options})"
    unwrapped = f"if(to_json(get({name}, 1)) = {checksum}, {name}[0], NULL)"
    return rows.withColumn(name, expr(eval_once(wrapped))).withColumn(
        name, expr(eval_once(unwrapped))
    )


def member(value: str, *keys: str) -> str:
    """Extract the variant at a nested key path. A missing key yields SQL null; a JSON null remains a variant."""
    path = "".join(f'["{key}"]' for key in keys)
    return f"try_variant_get({value}, '${path}')"


def get_field_by_aliases(value: str, aliases: Sequence[str]) -> str:
    """Extract the field for the first alias that is present, even if its value is a JSON null."""
    return f"coalesce({', '.join(member(value, alias) for alias in aliases)})"


def is_not_null(value: str) -> str:
    """Check that the value is neither SQL null nor JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def members(value: str) -> str:
    """Cast a JSON object to a map of variants; other values yield null."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def is_object(value: str) -> str:
    return f"({members(value)} IS NOT NULL)"


def as_array(value: str) -> str:
    """Cast a JSON array to an array of variants; other values yield null."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def string(value: str) -> str:
    """Cast a JSON string to a SQL string; other values yield null."""
    return (
        f"if(schema_of_variant({value}) = 'STRING', try_cast({value} AS STRING), NULL)"
    )


def as_double(value: str) -> str:
    """Cast a JSON number to a finite double; other values yield null."""
    type_name = f"substring_index(schema_of_variant({value}), '(', 1)"
    return f"if({type_name} IN ('BIGINT', 'DECIMAL', 'DOUBLE'), {finite_double(value)}, NULL)"


def numbers(value: str) -> str:
    """Cast a JSON array to an array of doubles, with null for non-numeric elements; non-arrays yield null."""
    return f"transform({as_array(value)}, element -> {as_double('element')})"


def as_integer_string(value: str) -> str:
    """Convert a JSON integer to a string; other values, including ``1.0``, yield null.

    Variants store integers wider than 64 bits as decimals.
    """
    return rf"if(schema_of_variant({value}) RLIKE r'\A(BIGINT|DECIMAL\((19|[23]\d),0\))\z', to_json({value}), NULL)"


def coerce_to_double(value: str) -> str:
    """Cast a JSON number or numeric string to a double; other values yield null."""
    return to_number(f"try_cast({value} AS STRING)")


def array_mean(values: str) -> str:
    """Compute the mean of an array of doubles, or null if the array is null, is empty or contains a null."""
    return f"try_divide(aggregate({values}, 0D, (total, term) -> total + term), array_size({values}))"
