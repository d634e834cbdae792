"""Ridge regression on SQL features, fitted by MLlib's normal-equation solver."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbsight.concurrency import run_concurrently
from kerbsight.storage import FileClient, checkpoint, join_path, qualify_uri

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per named feature. The default model predicts 0."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, str],
        label: str,
        weight: str = "1",
        ridge: float = 1e-6,
    ) -> LinearModel:
        """Fit a weighted ridge regression, or return the default model if ``df`` is empty.

        ``features``, ``label`` and ``weight`` are SQL expressions that must evaluate to finite values.
        """
        if df.isEmpty():
            return cls()
        vector = array_to_vector(
            F.expr(
                f"array({', '.join(f'double({expr})' for expr in features.values())})"
            )
        )
        examples = df.select(
            vector.alias("features"),
            F.expr(f"double({label}) AS label"),
            F.expr(f"double({weight}) AS weight"),
        )
        fitted = LinearRegression(
            solver="normal", regParam=ridge, weightCol="weight"
        ).fit(examples)
        return cls(
            fitted.intercept,
            dict(zip(features, fitted.coefficients.toArray().tolist(), strict=True)),
        )

    def prediction(self, features: Mapping[str, str]) -> str:
        """Return a SQL expression that computes the model's prediction."""
        terms = (
            f"{weight!r}D * double({features[name]})"
            for name, weight in self.weights.items()
        )
        return "(" + " + ".join([f"{self.intercept!r}D", *terms]) + ")"

    def save(self, spark: SparkSession, model_dir: str) -> None:
        client = FileClient()
        model_dir = qualify_uri(spark, model_dir)
        client.make_folder(model_dir)
        client.write(
            join_path(model_dir, _MODEL_FILE),
            json.dumps(asdict(self), indent=4).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearModel:
        return cls(
            **json.loads(
                FileClient().read(join_path(qualify_uri(spark, model_dir), _MODEL_FILE))
            )
        )


def clamp_expr(expr: str, low: float, high: float, missing: float = 0) -> str:
    """Clamp a SQL expression to ``[low, high]`` so outliers cannot dominate a fit. Nulls default to ``missing``."""
    return f"greatest({low}D, least({high}D, coalesce({expr}, {missing}D)))"


def cross_val_predict(
    df: DataFrame,
    group_col: str,
    features: Mapping[str, str],
    label: str,
    weight: str = "1",
    ridge: float = 1e-6,
    n_folds: int = 4,
) -> DataFrame:
    """Add an out-of-fold ``prediction`` column, using k-fold cross-validation grouped by ``group_col``."""
    feature_cols = {name: f"feature_{name}" for name in features}
    feature_exprs = (
        f"double({expr}) AS {feature_cols[name]}" for name, expr in features.items()
    )
    examples = checkpoint(
        df.selectExpr(
            "*", f"pmod(xxhash64({group_col}), {n_folds}) AS fold", *feature_exprs
        )
    )
    is_single_fold, first_group = examples.selectExpr(
        "min(fold) = max(fold)", f"min({group_col})"
    ).first()
    if is_single_fold:
        # With few groups, all of them may hash to the same fold, which would leave no training data.
        examples = examples.withColumn(
            "fold", (col(group_col) == first_group).cast("int")
        )

    def fit_excluding_fold(fold: int) -> LinearModel:
        return LinearModel.fit(
            examples.filter(f"fold != {fold}"), feature_cols, label, weight, ridge
        )

    models = run_concurrently(
        df.sparkSession, *(partial(fit_excluding_fold, fold) for fold in range(n_folds))
    )
    cases = " ".join(
        f"WHEN {fold} THEN {model.prediction(feature_cols)}"
        for fold, model in enumerate(models)
    )
    return examples.selectExpr(*df.columns, f"CASE fold {cases} END AS prediction")
