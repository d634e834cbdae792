"""Deduplicate and parse run artifacts: training logs, argument files and reports.

Each table is built from one file per run, so window partitions by run are bounded by the size of that file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from kerbsight.functions import text
from kerbsight.functions.columns import exprs, eval_once, is_in

_NAME = "substring_index(path, '/', -1)"
_KIND = f"""CASE WHEN startswith({_NAME}, 'results.csv') THEN 'log'
                 WHEN {_NAME} = 'args.yaml' THEN 'args'
                 WHEN {_NAME} IN ('metrics.json', 'metrics.txt') THEN 'report' END"""

# Maps epoch table columns to their training log headers.
LOG_HEADERS = {
    "epoch": "epoch",
    "time_s": "time",
    "train_box_loss": "train/box_loss",
    "train_cls_loss": "train/cls_loss",
    "train_dfl_loss": "train/dfl_loss",
    "precision": "metrics/precision(B)",
    "recall": "metrics/recall(B)",
    "map50": "metrics/mAP50(B)",
    "map50_95": "metrics/mAP50-95(B)",
    "val_box_loss": "val/box_loss",
    "val_cls_loss": "val/cls_loss",
    "val_dfl_loss": "val/dfl_loss",
    "lr_pg0": "lr/pg0",
    "lr_pg1": "lr/pg1",
    "lr_pg2": "lr/pg2",
}


def run_artifacts(run_files: DataFrame) -> DataFrame:
    """Filter to logs, argument files and reports, adding ``run``, ``kind`` and ``depth``.

    The canonical copy of a run's artifact is the one with the lowest ``depth``, with ties broken by lowest ``path``.
    """
    classified = run_files.filter("contains(path, '/')").selectExpr(
        "*",
        "substring_index(path, '/', 1) AS run",
        f"{_KIND} AS kind",
        "size(split(path, '/')) AS depth",
    )
    return classified.filter("kind IS NOT NULL")


def select_canonical_files(run_files: DataFrame, kind: str) -> DataFrame:
    """Return ``run``, ``path`` and ``content`` of each run's canonical ``kind`` file. Other copies are not shuffled."""
    copies = run_artifacts(run_files).filter(f"kind = '{kind}'")
    canonical = copies.groupBy("run").agg(
        expr("min(struct(depth, path, content)) AS chosen")
    )
    return canonical.selectExpr("run", "chosen.path", "chosen.content")


def dedupe_run_artifacts(run_files: DataFrame) -> DataFrame:
    """Return the canonical path per run and kind, with copy and version counts and the bytes its duplicates use."""
    versions = (
        run_artifacts(run_files)
        .selectExpr(
            "run",
            "kind",
            "depth",
            "path",
            "sha2(content, 256) AS digest",
            "octet_length(content) AS bytes",
        )
        .groupBy("run", "kind", "digest", "bytes")
        .agg(*exprs("min(struct(depth, path)) AS best", "count(*) AS copies"))
    )
    return versions.groupBy("run", "kind").agg(
        *exprs(
            "min(best).path AS path",
            "sum(copies) AS n_copies",
            "count(*) AS n_versions",
            "min_by((copies - 1) * bytes, best) AS redundant_bytes",
        )
    )


def _dedupe_keep_last_line(df: DataFrame, file_key: str, key: str) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy(file_key, key).orderBy(desc("line_no"))
    )
    return (
        df.withColumn("recency", recency_rank)
        .filter("recency = 1")
        .drop("recency", "line_no")
    )


def parse_logs(logs: DataFrame, file_key: str = "run") -> DataFrame:
    """Parse training logs into one typed row per log and epoch.

    Columns are resolved by header name, so they may be reordered or missing. Truncated lines and repeated headers
    are dropped, and only the last line of a duplicate epoch is kept.
    """
    header = rf"transform(split(regexp_extract(content, r'\A[^\r\n]*', 0), ','), name -> {text.trim('name')})"
    position_exprs = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in LOG_HEADERS.values()
    )
    field_exprs = (
        f"{text.trim(f'get(fields, positions[{index}])')} AS {name}"
        for index, name in enumerate(LOG_HEADERS)
    )
    cast_exprs = (
        f"{(text.to_count if name == 'epoch' else text.to_number)(name)} AS {name}"
        for name in LOG_HEADERS
    )
    epochs = (
        logs.selectExpr("*", f"{eval_once(header)} AS header")
        .selectExpr("*", f"{eval_once(f'array({position_exprs})')} AS positions")
        .selectExpr(
            "*", f"posexplode({text.split_lines('content')}) AS (line_no, line)"
        )
        .selectExpr("*", eval_once("split(line, ',')") + " AS fields")
        .filter("size(fields) = size(header)")
        .selectExpr(file_key, "line_no", *field_exprs)
        .selectExpr(file_key, "line_no", *cast_exprs)
    )
    return _dedupe_keep_last_line(epochs.filter("epoch IS NOT NULL"), file_key, "epoch")


def parse_arguments(argument_files: DataFrame, file_key: str = "run") -> DataFrame:
    """Parse top-level ``key: value`` lines into one row per file and key.

    Values remain strings, with one pair of enclosing quotes stripped.
    """
    value = text.unquote(text.trim("substring(line, instr(line, ':') + 1)"))
    entries = (
        argument_files.selectExpr(
            file_key, f"posexplode({text.split_lines('content')}) AS (line_no, line)"
        )
        .filter(r"line RLIKE r'\A\w+:( |\z)'")
        .selectExpr(
            file_key,
            "line_no",
            "substring_index(line, ':', 1) AS arg_key",
            f"{value} AS arg_value",
        )
    )
    return _dedupe_keep_last_line(entries, file_key, "arg_key")


def training_epochs(run_files: DataFrame) -> DataFrame:
    """Parse each run's canonical training log into one row per epoch."""
    return parse_logs(select_canonical_files(run_files, "log"))


def run_arguments(run_files: DataFrame) -> DataFrame:
    """Return each run's hyperparameters as ``run``, ``arg_key`` and ``arg_value``."""
    return parse_arguments(select_canonical_files(run_files, "args"))


def pivot_arguments(arguments: DataFrame, *names: str) -> DataFrame:
    """Pivot the named arguments into string columns, for runs that have at least one of them."""
    pivot_columns = (
        expr(f"max(if(arg_key = '{name}', arg_value, NULL)) AS `{name}`")
        for name in names
    )
    return arguments.filter(is_in("arg_key", names)).groupBy("run").agg(*pivot_columns)


def epoch_counts(epochs: DataFrame) -> DataFrame:
    """Count the logged epochs per run as ``n_epochs``, which may differ from the configured number."""
    return epochs.groupBy("run").agg(expr("count(*) AS n_epochs"))
