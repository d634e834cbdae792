"""Estimate each architecture's effect on mAP50-95, controlling for hyperparameters that differ between runs."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kerbsight.functions.columns import exprs, literal
from kerbsight.functions.text import to_number
from kerbsight.operators.experiments.artifacts import pivot_arguments, epoch_counts
from kerbsight.storage import checkpoint

RIDGE = 0.01
SETTINGS = {
    "batch": "log2(batch)",
    "imgsz": "log2(imgsz)",
    "lr0": "log2(lr0)",
    "epochs": "log2(n_epochs)",
    "freeze": "double((freeze > 0) IS TRUE)",
}

_ARGUMENTS = ("batch", "imgsz", "lr0", "freeze")
# Regression columns in order: the intercept, the settings and the target.
_COLUMNS = ("1D", *SETTINGS.values(), "map50_95")


def build_observations(
    experiment_runs: DataFrame,
    metrics: DataFrame,
    epochs: DataFrame,
    arguments: DataFrame,
) -> DataFrame:
    """Return distinct (run, model) pairs with a result, a log, and positive batch size, image size and learning rate."""
    settings = pivot_arguments(arguments, *_ARGUMENTS).withColumns(
        {key: expr(to_number(key)) for key in _ARGUMENTS}
    )
    run_models = experiment_runs.select("run", "model").dropna().distinct()
    return (
        run_models.join(metrics.select("run", "map50_95").dropna(), "run")
        .join(epoch_counts(epochs), "run")
        .join(settings.filter("batch > 0 AND imgsz > 0 AND lr0 > 0"), "run")
    )


def fit_architecture_effects(
    observations: DataFrame, ridge: float = RIDGE
) -> DataFrame:
    """Fit an exact ridge regression of ``map50_95`` on an intercept, per-model effects and the :data:`SETTINGS`.

    Given the other coefficients, a model's effect follows from its own aggregates. Substituting it leaves six equations
    for any number of models and runs, and only those are solved on the driver. The intercept is not penalised.
    """
    indices = range(len(_COLUMNS))
    sums = (f"sum({value}) AS sum_{i}" for i, value in enumerate(_COLUMNS))
    products = (
        f"sum({_COLUMNS[i]} * {_COLUMNS[j]}) AS product_{i}_{j}"
        for i, j in product(indices, indices)
    )
    model_stats = checkpoint(
        observations.groupBy("model").agg(
            *exprs("count(*) AS n_runs", *sums, *products)
        )
    )
    denominator = f"(n_runs + {literal(float(ridge))})"
    reduced = (
        f"sum(product_{i}_{j} - sum_{i} * sum_{j} / {denominator})"
        for i, j in product(indices, indices)
    )
    n_runs, *cells = (
        cell or 0 for cell in model_stats.selectExpr("sum(n_runs)", *reduced).first()
    )

    system = np.reshape(cells, (len(indices), -1))[:-1]
    penalties = np.diag([0 if n_runs else 1, *[ridge] * len(SETTINGS)])
    effects = np.linalg.solve(system[:, :-1] + penalties, system[:, -1]).tolist()
    explained = " + ".join(
        f"{literal(effect)} * sum_{i}" for i, effect in enumerate(effects)
    )
    shared_effects = pa.table(
        {
            "term_kind": ["intercept", *["setting"] * len(SETTINGS)],
            "term": ["intercept", *SETTINGS],
            "n_runs": [n_runs] * len(effects),
            "effect": effects,
        }
    )
    return model_stats.selectExpr(
        "'model' AS term_kind",
        "model AS term",
        "n_runs",
        f"(sum_{indices[-1]} - ({explained})) / {denominator} AS effect",
    ).union(
        observations.sparkSession.createDataFrame(shared_effects).filter(
            col("n_runs") > 0
        )
    )
