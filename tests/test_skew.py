"""Tests that skew-handling plans return the same results as the default plans."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from kerbsight.operators.experiments.comparisons import compare_runs
from kerbsight.operators.graphs import ancestry, connected_components
from kerbsight.operators.ordering import running_totals, aggregate_with_medians
from kerbsight.operators.skew import find_hot_keys, salted_join
from tests.support import rows, settings, override_skew_thresholds

SPLITTING_QUERIES = """
    class_statistics camera_profiles efficiency_frontier model_leaderboard postprocess_detections iou_pairs pr_curve
    average_precision_by_size suppression_sweep rescore_revised_labels evaluate_runs confusion_matrix recall_by_distance
    accuracy_by_camera false_positive_types worst_images variant_regressions detection_distances consensus_boxes
""".split()


def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id % 7) AS key", "id", "id % 5 AS amount"
    )

    def collect_totals(max_group_size):
        return rows(
            running_totals(
                df,
                ["key"],
                [desc("id")],
                {"so_far": "amount"},
                {"whole": "amount"},
                max_group_size,
            )
        )

    expected = collect_totals(900)
    with override_skew_thresholds(spark):
        assert collect_totals(900) == collect_totals(None) == expected


@pytest.mark.parametrize(("window_rows", "n_sliced"), [(100, [300]), (300, [])])
def test_only_skewed_groups_are_range_partitioned(
    spark, monkeypatch, window_rows, n_sliced
):
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 20) AS key", "id % 5 AS amount"
    )
    args = (df, ["key"], [desc("id")], {"so_far": "amount"}, {"whole": "amount"}, 900)
    expected = rows(running_totals(*args))
    repartitioned_counts = []
    original_repartition = type(df).repartitionByRange

    def repartition_spy(input_df, *columns):
        repartitioned_counts.append(input_df.count())
        return original_repartition(input_df, *columns)

    monkeypatch.setattr(type(df), "repartitionByRange", repartition_spy)
    with override_skew_thresholds(spark, window_rows=window_rows):
        assert rows(running_totals(*args)) == expected
    assert repartitioned_counts == n_sliced


def test_medians_are_exact_with_ties_nulls_and_null_keys(spark):
    rng = random.Random(1)
    groups = {
        key: [float(rng.randrange(size)) for _ in range(size)]
        for key, size in [(None, 200), (1, 201), (2, 2), (3, 1)]
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in [*groups[key], None]]
        + [(4, None)],
        "k INT, v DOUBLE",
    )
    with override_skew_thresholds(spark):
        medians = dict(
            rows(
                aggregate_with_medians(df, ["k"], ["count(*) AS n"], {"middle": "v"}),
                "k",
                "middle",
            )
        )
    assert medians == {
        key: statistics.median(values) for key, values in groups.items()
    } | {4: None}


def test_salted_join_spreads_hot_key_across_partitions(spark):
    facts_df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    with override_skew_thresholds(spark), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = salted_join(
            facts_df,
            lookup_df,
            "key",
            "left",
            find_hot_keys(facts_df, ["key"], 50),
            col("id"),
        )
        assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", "left"))
        assert (
            joined_df.select("key", spark_partition_id())
            .filter("key = 0")
            .distinct()
            .count()
            > 2
        )


def test_compare_runs_uses_aqe_skew_join_for_skewed_baseline(spark, capsys):
    run_exprs = (
        "concat('run', if(id % 3 = 0, 0, id)) AS baseline_run",
        "concat('run', id + 1) AS variant_run",
    )
    pairs_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS experiment_id", *run_exprs
    )
    metrics_df = spark.range(60_001).selectExpr(
        "concat('run', id) AS run", "0.5D AS map50_95", "0.5D AS f1_score"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(spark, skew_join_conf):
        comparison_df = compare_runs(pairs_df, metrics_df)
        assert comparison_df.toArrow().num_rows == 60_000
        comparison_df.explain()
    assert "SortMergeJoin(skew=true) [baseline_run" in capsys.readouterr().out


def test_connected_components_handles_long_path_with_random_node_ids(spark):
    path = random.Random(2).sample(range(1, 500), 300)
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:], strict=False), (900, 901), (901, 900), (950, 950)],
        "a LONG, b LONG",
    )
    assert dict(rows(connected_components(edges_df))) == {
        node: min(path) for node in path if node != min(path)
    } | {901: 900}


def test_ancestry_handles_long_chains_and_cycles(spark):
    rng = random.Random(3)
    parents = {node: node - 1 if node else None for node in range(70)}
    parents |= {node: 100 + (node + 1) % 10 for node in range(100, 110)} | {
        110: 111,
        111: 110,
    }
    for node in range(200, 300):
        parents[node] = rng.choice([rng.choice(list(parents)), max(parents)])
    chains = {node: [node] for node in parents}
    for chain in chains.values():
        while parents[chain[-1]] not in (None, *chain):
            chain.append(parents[chain[-1]])

    ancestry_df = ancestry(
        spark.createDataFrame(
            [(*edge, edge[0]) for edge in parents.items()],
            "node LONG, parent LONG, weight LONG",
        )
    )
    assert rows(ancestry_df) == [
        (
            node,
            parents[node],
            *(
                (chain[-1], len(chain) - 1, sum(chain))
                if parents[chain[-1]] is None
                else (None, None, None)
            ),
            sum(node in other_chain[1:] for other_chain in chains.values()),
        )
        for node, chain in chains.items()
    ]


def test_ancestry_query_planning_scales_to_very_long_chain(spark):
    chain_df = spark.range(70_000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent", "1L AS weight"
    )
    mismatch_expr = "root != 0 OR depth != node OR total != node + 1 OR n_descendants != 69999 - node"
    assert tuple(
        ancestry(chain_df)
        .selectExpr("count(root)", f"count_if({mismatch_expr})")
        .first()
    ) == (70_000, 0)
