"""Load the SQL files stored alongside the queries.

A file can declare dependencies on its first line, such as ``-- uses: label_objects, camera_intrinsics``. An entry
like ``scored_boxes = final_boxes`` substitutes the second file for the first in all dependencies listed after it.
"""

from __future__ import annotations

import re
from pathlib import Path


def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def prepend_ctes(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    files, ctes = sql_files(), {}

    def resolve_dependencies(statement: str) -> None:
        uses_match = re.match(r"-- uses: (.*)", statement)
        for dependency in uses_match[1].split(", ") if uses_match else []:
            name, _, override = dependency.partition(" = ")
            if name not in ctes:
                source = files[override or name].read_text(encoding="utf-8")
                resolve_dependencies(source)
                ctes[name] = f"{name} AS MATERIALIZED (\n{source})"

    resolve_dependencies(sql)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql}\n)"
        if ctes
        else sql
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over views named after the input tables."""
    return prepend_ctes(sql_files()[name].read_text(encoding="utf-8"))
