"""Run catalog: summarizes each run's artifacts and compares its logged epochs with its planned epochs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbsight.functions import text
from kerbsight.functions.columns import exprs
from kerbsight.operators.experiments.artifacts import (
    parse_arguments,
    parse_logs,
    run_artifacts,
)
from kerbsight.operators.experiments.reports import parse_reports, reported_metric_expr

FILE_METADATA_SCHEMA = (
    "path STRING, run STRING, kind STRING, depth INT, modified_at TIMESTAMP, "
    "logged_epochs BIGINT, planned_epochs INT, has_report BOOLEAN, map50_95 DOUBLE"
)
CATALOG_SCHEMA = (
    "run STRING, n_files BIGINT, last_modified TIMESTAMP, planned_epochs INT, logged_epochs BIGINT, state STRING, "
    "has_report BOOLEAN, map50_95 DOUBLE"
)


def extract_file_metadata(run_files: DataFrame) -> DataFrame:
    """Extract one :data:`FILE_METADATA_SCHEMA` row per file, so the catalog never has to reparse a file."""
    files = run_artifacts(run_files).repartition("path")
    logged = (
        parse_logs(files.filter("kind = 'log'"), "path")
        .groupBy("path")
        .agg(expr("count(*) AS logged_epochs"))
    )
    planned = (
        parse_arguments(files.filter("kind = 'args'"), "path")
        .filter("arg_key = 'epochs'")
        .selectExpr("path", f"{text.to_count('arg_value')} AS planned_epochs")
    )
    reports = parse_reports(files.filter("kind = 'report'")).selectExpr(
        "path",
        "report IS NOT NULL AS has_report",
        f"{reported_metric_expr('map50_95')} AS map50_95",
    )
    metadata = files.select("path", "run", "kind", "depth", "modified_at")
    return (
        metadata.join(logged, "path", "left")
        .join(planned, "path", "left")
        .join(reports, "path", "left")
    )


def build_catalog_rows(file_metadata: DataFrame) -> DataFrame:
    """Aggregate file metadata into one :data:`CATALOG_SCHEMA` row per run."""

    def canonical_value_expr(kind: str, column: str) -> str:
        return f"min_by({column}, struct(depth, path)) FILTER (WHERE kind = '{kind}')"

    runs = file_metadata.groupBy("run").agg(
        *exprs(
            "count(*) AS n_files",
            "max(modified_at) AS last_modified",
            f"{canonical_value_expr('args', 'planned_epochs')} AS planned_epochs",
            f"coalesce({canonical_value_expr('log', 'logged_epochs')}, 0) AS logged_epochs",
            f"coalesce({canonical_value_expr('report', 'has_report')}, false) AS has_report",
            f"{canonical_value_expr('report', 'map50_95')} AS map50_95",
        )
    )
    state = """CASE WHEN logged_epochs = 0 THEN 'no_epochs'
                    WHEN planned_epochs IS NULL THEN 'no_plan'
                    WHEN logged_epochs < planned_epochs THEN 'short'
                    WHEN logged_epochs > planned_epochs THEN 'extended'
                    ELSE 'complete' END AS state"""
    return runs.selectExpr(
        "* EXCEPT (has_report, map50_95)", state, "has_report", "map50_95"
    )
