"""Track the latest state of each revised label file from a change feed with late and duplicate edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbsight.functions.columns import exprs
from kerbsight.operators.dataset.revisions import FILE_STATE
from kerbsight.operators.extraction.labels import parse_labels
from kerbsight.streaming.runner import TableMaintainer


class LabelFileStates(TableMaintainer):
    """Maintains each file's latest revision, its state (``ok``, ``malformed`` or ``deleted``) and revision count."""

    SCHEMA = "file_name STRING, revision_id BIGINT, edited_at TIMESTAMP, state STRING, n_objects BIGINT, n_revisions BIGINT"
    KEYS = ("file_name",)

    def start(
        self, revisions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Revisions are validated on arrival, so their text is never shuffled or stored in state."""
        validated = parse_labels(revisions, ["line_no"]).selectExpr(
            "file_name",
            "edited_at",
            "revision_id",
            f"{FILE_STATE} AS state",
            "bigint(size(objects)) AS n_kept",
        )
        latest_revisions = (
            validated.dropDuplicates(["revision_id"])
            .groupBy("file_name")
            .agg(
                *exprs(
                    "max(struct(edited_at, revision_id, state, n_kept)) AS newest",
                    "count(*) AS n_revisions",
                )
            )
        )
        file_states = latest_revisions.selectExpr(
            "file_name",
            "newest.revision_id",
            "newest.edited_at",
            "newest.state",
            "if(newest.state = 'ok', newest.n_kept, NULL) AS n_objects",
            "n_revisions",
        )
        return self._start(file_states, self.table.upsert, interval)
