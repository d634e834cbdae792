"""Run lineage: the parent of each fine-tuned run and the cumulative training epochs of each model."""

from pyspark.sql import DataFrame

from kerbsight.operators.experiments.artifacts import (
    pivot_arguments,
    epoch_counts,
    run_arguments,
    run_artifacts,
    training_epochs,
)
from kerbsight.operators.graphs import ancestry
from kerbsight.operators.skew import allow_skew_split

# Paths to a run's saved weights end in ``<run>/weights/<file>``, with forward slashes or backslashes.
_WEIGHTS_PATH_PATTERN = r"(?<![^/\\])([^/\\]*)[/\\]weights[/\\][^/\\]+\z"


def run_lineage(run_files: DataFrame) -> DataFrame:
    """Return each run's parent, root, depth, total epochs including its ancestors, and descendant count.

    A run has no parent if it started from stock weights, an unknown run's weights or its own weights after a resume.
    """
    runs = run_artifacts(run_files).select("run").distinct()
    candidates = pivot_arguments(run_arguments(run_files), "model").selectExpr(
        "run",
        f"get(regexp_extract_all(model, r'{_WEIGHTS_PATH_PATTERN}'), 0) AS parent",
    )
    parents = candidates.filter("parent != run").join(
        allow_skew_split(runs.toDF("parent"), "parent"), "parent", "left_semi"
    )
    nodes = runs.join(parents, "run", "left").join(
        epoch_counts(training_epochs(run_files)), "run", "left"
    )
    lineage = ancestry(
        nodes.selectExpr("run AS node", "parent", "coalesce(n_epochs, 0) AS weight")
    )
    return lineage.toDF(
        "run", "parent_run", "root_run", "depth", "total_epochs", "n_descendants"
    )
