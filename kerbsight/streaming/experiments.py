"""Track the best run of each experiment as validation reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from kerbsight.operators.experiments.artifacts import run_artifacts
from kerbsight.operators.experiments.comparisons import experiment_leaders
from kerbsight.operators.experiments.reports import parse_reports, reported_metric_expr
from kerbsight.sinks.upserts import UpsertTable
from kerbsight.storage import checkpoint, join_path
from kerbsight.streaming.runner import TableMaintainer


class ExperimentLeaders(TableMaintainer):
    """Maintains the best run and the runner-up of each experiment.

    A higher-priority copy of a report replaces an earlier one even if it scores lower or is malformed, so a leader can
    lose its rank or drop out. Each micro-batch therefore fully re-ranks the affected experiments, and only those.
    """

    SCHEMA = "experiment_id BIGINT, n_reported BIGINT, best_run STRING, best_map DOUBLE, runner_up STRING, margin DOUBLE"
    KEYS = ("experiment_id",)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._scores = UpsertTable(
            spark, join_path(output, "runs"), "run STRING, map50_95 DOUBLE", ["run"]
        )

    def start(
        self,
        run_files: DataFrame,
        experiment_runs: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. ``experiment_runs`` is a static DataFrame."""
        reports = parse_reports(run_artifacts(run_files).filter("kind = 'report'"))
        preferred_report_expr = (
            f"min(struct(depth, path, {reported_metric_expr('map50_95')} AS map50_95))"
        )
        scores = reports.groupBy("run").agg(
            expr(f"{preferred_report_expr}.map50_95 AS map50_95")
        )

        def upsert_batch(updated_scores: DataFrame, batch_id: int) -> None:
            updated_scores = checkpoint(updated_scores)
            self._scores.upsert(updated_scores, batch_id)
            affected_ids = (
                experiment_runs.join(updated_scores, "run", "left_semi")
                .select("experiment_id")
                .distinct()
            )
            runs_to_rank = experiment_runs.join(
                affected_ids, "experiment_id", "left_semi"
            )
            self.table.upsert(
                experiment_leaders(runs_to_rank, self._scores.read()),
                batch_id,
                affected_ids,
            )

        return self._start(scores, upsert_batch, interval)
