"""Tests for ML models and approximate sketches, evaluated on held-out rows or against exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from kerbsight.models import distance
from kerbsight.models.linear import LinearModel, cross_val_predict
from kerbsight.models.shapes import box_shape_clusters
from kerbsight.plans.learning import queries
from kerbsight.plans.profiling.queries import approx_feature_quantiles
from kerbsight.plans.statements import build_statement
from kerbsight.plans.views import objects_by_saved_split
from kerbsight.storage import checkpoint
from tests.builders import at, label, prediction, run_files, training_log, write_tables
from tests.support import assert_same_table, get_data_dir, rows, run_duckdb_query


def run_reference_sql(name: str):
    return run_duckdb_query(build_statement(name), get_data_dir("sf0.01")).to_pandas()


def test_saved_distance_model_outperforms_fallback_on_validation_split(spark, tmp_path):
    result_df = queries.distance_model(spark, get_data_dir("sf0.01"), str(tmp_path))
    mae_exprs = (
        f"avg(abs({prefix}_distance_m - true_distance_m))"
        for prefix in ("predicted", "fallback")
    )
    model_mae, fallback_mae, min_distance = result_df.selectExpr(
        *mae_exprs, "min(predicted_distance_m)"
    ).first()
    assert model_mae <= 0.5 * fallback_mae and min_distance > 0

    objects_df = checkpoint(objects_by_saved_split(spark, get_data_dir("sf0.01")))
    masked_df = objects_df.withColumn(
        "true_distance_m", expr("if(split = 'train', true_distance_m, 1)")
    )
    val_df = distance.filter_measurable_objects(objects_df).where("split = 'val'")
    for model in (
        LinearModel.load(spark, str(tmp_path)),
        distance.fit_distance_model(masked_df),
    ):
        assert_same_table(
            distance.predict_distances(val_df, model)
            .select(*result_df.columns)
            .toArrow(),
            result_df.toArrow(),
        )

    untrained_df = distance.predict_distances(
        val_df, distance.fit_distance_model(val_df)
    )
    assert untrained_df.where("predicted_distance_m != fallback_distance_m").isEmpty()


def test_cross_val_predict_has_no_group_leakage(spark):
    df = spark.range(200).selectExpr(
        "id % 20 AS image", "id AS x", "if(id % 20 = 3, 1e6, 2 * id) AS y"
    )
    scored_df = cross_val_predict(df, "image", {"x": "x"}, "y").where("image = 3")
    assert all(
        y_pred == pytest.approx(2 * x, abs=0.01)
        for x, y_pred in rows(scored_df, "x", "prediction")
    )


def test_miss_risk_model_outperforms_base_rate(spark):
    result = (
        queries.miss_risk_model(spark, get_data_dir("sf0.01"))
        .toPandas()
        .set_index(["image_id", "object_idx"])
        .sort_index()
    )
    matches = (
        run_reference_sql("object_finds").groupby(["image_id", "object_idx"]).pred_id
    )
    assert list(result.n_runs) == list(matches.size()) and list(
        result.n_missed
    ) == list(matches.size() - matches.count())

    def weighted_mse(y_pred) -> float:
        return np.average(
            (y_pred - result.n_missed / result.n_runs) ** 2, weights=result.n_runs
        )

    assert result.miss_probability.between(0, 1).all()
    assert weighted_mse(result.miss_probability) <= 0.85 * weighted_mse(
        result.n_missed.sum() / result.n_runs.sum()
    )


def test_accuracy_forecast_outperforms_mean_gain_baseline(spark):
    result = (
        queries.final_accuracy_forecast(spark, get_data_dir("sf0.01"))
        .toPandas()
        .set_index("run")
        .sort_index()
    )
    epochs = run_reference_sql("training_epochs").dropna(subset="map50_95")
    finished = epochs[epochs.run.isin(epochs.run[epochs.epoch >= 20])]
    assert (
        result.early_map.to_dict()
        == finished[finished.epoch <= 10].groupby("run").map50_95.max().to_dict()
    )
    gain = result.best_map - result.early_map
    mae = (result.predicted_map - result.best_map).abs().mean()
    assert mae <= 0.3 * gain.mean() and mae < (gain - gain.mean()).abs().mean()


def test_models_fall_back_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        label_files=[("a.txt", at(), label(occlusion="unknown"))],
        predictions=[prediction(1, None, None, None)],
        run_files=run_files(
            {"a/results.csv": training_log([epoch / 40 for epoch in range(1, 21)])}
        ),
    )
    assert rows(queries.miss_risk_model(spark, data_dir)) == [("a", 0, 0, 1, 1, 0.5)]
    assert rows(queries.final_accuracy_forecast(spark, data_dir)) == [
        ("a", 0.25, 0.5, 0.25)
    ]


def test_cross_val_predict_handles_all_groups_hashing_to_one_fold(spark):
    groups_df = (
        spark.range(100).where("pmod(xxhash64(id), 4) = 0").orderBy("id").limit(3)
    )
    assert (
        rows(cross_val_predict(groups_df, "id", {"x": "id"}, "7"), "prediction")
        == [(pytest.approx(7),)] * 3
    )


def test_architecture_effects_match_closed_form_ridge_solution(spark):
    hyperparams = run_reference_sql("run_arguments").pivot(
        index="run", columns="arg_key", values="arg_value"
    )
    runs = (
        hyperparams[["batch", "imgsz", "lr0", "freeze"]]
        .apply(pd.to_numeric, errors="coerce")
        .assign(
            epochs=run_reference_sql("training_epochs").groupby("run").size(),
            y=run_reference_sql("metric_reports").set_index("run").map50_95,
        )
    )
    run_models = run_duckdb_query(
        "SELECT DISTINCT run, model FROM experiment_runs", get_data_dir("sf0.01")
    ).to_pandas()
    observed = run_models.join(runs, on="run").dropna(subset=["model", "epochs", "y"])
    observed = observed.query("batch > 0 and imgsz > 0 and lr0 > 0")
    design = pd.get_dummies(observed.model).join(
        np.log2(observed[["batch", "imgsz", "lr0", "epochs"]])
    )
    design = design.assign(freeze=observed.freeze > 0, intercept=1).astype(float)
    coefs = np.linalg.solve(
        design.T @ design + np.diag(0.01 * (design.columns != "intercept")),
        design.T @ observed.y,
    )

    run_counts = observed.model.value_counts()
    assert rows(
        queries.architecture_effects(spark, get_data_dir("sf0.01")),
        "term",
        "n_runs",
        "effect",
    ) == [
        (term, run_counts.get(term, len(observed)), pytest.approx(effect, abs=1e-7))
        for term, effect in sorted(zip(design.columns, coefs, strict=True))
    ]


@pytest.mark.parametrize("n_shapes", [1, 4, 12])
def test_cluster_count_equals_distinct_shapes_capped_at_nine(spark, n_shapes):
    shapes_df = spark.range(5 * n_shapes).selectExpr(
        f"0.3 + 1e-6 * (id % {n_shapes}) AS w", "0.1D AS h"
    )
    cluster_sizes = [n for (n,) in rows(box_shape_clusters(shapes_df), "n_boxes")]
    assert (len(cluster_sizes), sum(cluster_sizes)) == (min(n_shapes, 9), 5 * n_shapes)


def test_approx_quantiles_are_within_rank_error_tolerance(spark):
    objects = run_reference_sql("clean_objects")
    estimates = rows(approx_feature_quantiles(spark, get_data_dir("sf0.01")))
    assert len(estimates) == 5 * 4 * 7
    for class_name, feature, pct, n, estimate in estimates:
        values = objects[feature][objects["class"] == class_name]
        assert n == len(values) and (values == estimate).any()
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n - 1
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * n + 1
