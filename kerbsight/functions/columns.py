"""General helpers for building projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to columns."""
    return [expr(sql_expr) for sql_expr in sql_exprs]


def named_exprs(**sql_exprs: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: expr(sql_expr) for name, sql_expr in sql_exprs.items()}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def eval_once(value: str) -> str:
    """Evaluate an expensive expression once per row, regardless of how often it is referenced downstream.

    Spark inlines a regular projection into each pushed-down filter and into any lambda that references it,
    where it is evaluated once per element. Wrapping the expression in a generator prevents both.
    """
    return f"explode(array({value}))"


def eval_all_once(*aliased_exprs: str) -> str:
    """Like :func:`eval_once`, but for multiple columns, each given as ``value AS name``."""
    return f"inline(array(struct({', '.join(aliased_exprs)})))"


def literal(value: str | int | float) -> str:
    """Format a value as a SQL literal. Non-alphanumeric strings are hex-encoded, so any string is safe to embed."""
    if isinstance(value, str):
        return f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"
    return f"double('{value}')" if isinstance(value, float) else str(int(value))


def is_in(value: str, choices: Iterable[str | int]) -> str:
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def lookup(mapping: Mapping, key: str) -> str:
    """Build a CASE expression that looks up ``key`` in a small constant mapping, yielding null if not found."""
    cases = " ".join(
        f"WHEN {literal(map_key)} THEN {literal(value)}"
        for map_key, value in mapping.items()
    )
    return f"CASE {key} {cases} END" if mapping else "NULL"
