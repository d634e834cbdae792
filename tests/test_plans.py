"""Tests for physical plan structure with automatic broadcast joins disabled to simulate large inputs."""

import re

import pytest

from kerbsight.plans.catalog import all_queries
from kerbsight.plans.views import clean_view
from tests.support import get_data_dir, settings

QUERIES = all_queries() | {"clean_view": clean_view}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name: str) -> str:
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.maxMetadataStringLength": 1000,
            },
        ):
            QUERIES[name](spark, get_data_dir("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles", "python_steps"),
    [
        ("image_dimensions", 0, 1),
        ("label_objects", 0, 0),
        ("camera_intrinsics", 0, 0),
        ("frame_inventory", 1, 0),
        ("clean_view", 3, 1),
        ("frame_summaries", 3, 1),
        ("box_anomalies", 3, 1),
        ("training_curves", 1, 0),
        ("training_plateaus", 1, 0),
        ("macro_metrics", 1, 0),
    ],
)
def test_each_input_is_shuffled_at_most_once(plan_of, name, shuffles, python_steps):
    plan = plan_of(name)
    assert (plan.count("Exchange "), plan.count("ArrowEvalPython")) == (
        shuffles,
        python_steps,
    )
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [("pr_curve", 1)],
)
def test_metrics_scan_and_match_predictions_and_labels_once(
    plan_of, name, python_steps
):
    plan = plan_of(name)
    scan_columns = sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    )
    prediction_columns = ["pred_id", "run", "image_id", "category_id", "bbox", "score"]
    assert scan_columns == [["file_name", "content"], prediction_columns]
    assert plan.count("ArrowEvalPython") == python_steps
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )


def test_frame_inventory_prunes_scans_to_file_name(plan_of):
    assert (
        re.findall(r"ReadSchema: (.*)", plan_of("frame_inventory"))
        == ["struct<file_name:string>"] * 3
    )
