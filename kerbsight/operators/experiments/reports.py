"""Parse the validation reports that runs saved at training time."""

from pyspark.sql import DataFrame

from kerbsight.functions import json_values
from kerbsight.functions.columns import eval_all_once, named_exprs, eval_once
from kerbsight.operators.experiments.artifacts import select_canonical_files

# Metric names mapped to their keys in a report's ``metrics_global`` and ``metrics_per_class`` objects.
GLOBAL_KEYS = {
    "precision": "precision",
    "recall": "recall",
    "f1_score": "f1_score",
    "map50": "mAP_0.5",
    "map50_95": "mAP_0.5_0.95",
}
PER_CLASS_KEYS = {
    "precision": "precision",
    "recall": "recall",
    "f1_score": "f1_score",
    "map50": "ap50",
    "map50_95": "ap",
}
PATH_KEYS = {
    "model_path": "model",
    "saved_plots_dir": "saved_plots_dir",
    "predictions_json": "predictions_json",
}

_CLASS_NAMES = json_values.members(
    json_values.member("report", "metrics_per_class", "class_names")
)


def parse_reports(report_files: DataFrame) -> DataFrame:
    """Add a ``report`` variant column, which is null unless the file contains exactly one complete JSON object."""
    parsed = json_values.with_json(report_files, "content", "report")
    return parsed.withColumns(
        named_exprs(
            report=eval_once(f"if({json_values.is_object('report')}, report, NULL)")
        )
    )


def saved_reports(run_files: DataFrame) -> DataFrame:
    """Return ``run``, ``path`` and ``report`` for each run's canonical report, with no fallback if it is malformed."""
    return parse_reports(select_canonical_files(run_files, "report")).drop("content")


def malformed_reports(reports: DataFrame) -> DataFrame:
    return reports.filter("report IS NULL").select("run", "path")


def reported_metric_expr(metric: str) -> str:
    """Return a SQL expression that reads a global metric from ``report`` without recomputing it."""
    return json_values.as_double(
        json_values.member("report", "metrics_global", GLOBAL_KEYS[metric])
    )


def _with_class_lists(reports: DataFrame) -> DataFrame:
    list_exprs = (
        f"{json_values.numbers(json_values.member('report', 'metrics_per_class', key))} AS {metric}_list"
        for metric, key in PER_CLASS_KEYS.items()
    )
    return reports.filter("report IS NOT NULL").selectExpr(
        "*", eval_all_once(f"{_CLASS_NAMES} AS names", *list_exprs)
    )


def metric_reports(reports: DataFrame) -> DataFrame:
    """Return one row per valid report with its paths and global metrics. Values of the wrong type become null."""
    return reports.filter("report IS NOT NULL").selectExpr(
        "run",
        *(
            f"{json_values.string(json_values.member('report', key))} AS {name}"
            for name, key in PATH_KEYS.items()
        ),
        *(f"{reported_metric_expr(metric)} AS {metric}" for metric in GLOBAL_KEYS),
        f"greatest(size({_CLASS_NAMES}), 0) AS n_classes",
    )


def _with_alignment(reports: DataFrame) -> DataFrame:
    """Add the ``aligned`` flag. Metric lists have no class ids, so each needs one value per class ``0`` to ``n-1``."""
    same_length = " AND ".join(
        f"size({metric}_list) = size(names)" for metric in PER_CLASS_KEYS
    )
    contiguous_ids = "forall(sequence(0, size(names) - 1), class_id -> map_contains_key(names, string(class_id)))"
    is_aligned = f"(size(names) > 0 AND {same_length} AND {contiguous_ids}) IS TRUE"
    return _with_class_lists(reports).selectExpr("*", f"{is_aligned} AS aligned")


def per_class_metrics(reports: DataFrame) -> DataFrame:
    """Return one row per report and class. Skip unaligned reports, where a gap would shift values between classes."""
    columns = ("precision", "recall", "f1_score", "ap50", "ap50_95")
    metric_exprs = (
        f"{metric}_list[class_id] AS {name}"
        for metric, name in zip(PER_CLASS_KEYS, columns, strict=True)
    )
    return (
        _with_alignment(reports)
        .filter("aligned")
        .selectExpr("*", "explode(sequence(0, size(names) - 1)) AS class_id")
        .selectExpr(
            "run",
            "class_id",
            "try_cast(names[string(class_id)] AS STRING) AS class_name",
            *metric_exprs,
        )
    )


def unaligned_reports(reports: DataFrame) -> DataFrame:
    return _with_alignment(reports).filter("NOT aligned").select("run", "path")


def macro_metrics(reports: DataFrame) -> DataFrame:
    """Compare each global metric with the unweighted mean of its per-class values.

    A missing precision, recall or F1 falls back to the mean, so macro F1 is the mean of the per-class F1 scores. The
    two mAP metrics are passed through unchanged.
    """
    stack_args = ", ".join(
        f"'{metric}', {reported_metric_expr(metric)}, {json_values.array_mean(f'{metric}_list')}"
        for metric in GLOBAL_KEYS
    )
    return (
        _with_class_lists(reports)
        .selectExpr(
            "run",
            f"stack({len(GLOBAL_KEYS)}, {stack_args}) AS (metric, stated, class_mean)",
        )
        .selectExpr(
            "*",
            "if(metric IN ('map50', 'map50_95'), stated, coalesce(stated, class_mean)) AS macro_value",
            "abs(stated - class_mean) <= 1e-9D AS agrees",
        )
    )
