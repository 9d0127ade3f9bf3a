"""Maintain the latest status of each run from a stream of run events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stowcast.operators.runs import run_statuses
from stowcast.sources.keyed_table import KeyedTable
from stowcast.streaming.feeds import start_foreach_batch

STATUS_SCHEMA = (
    "run_id string, run_type string, status string, started_at timestamp, finished_at timestamp, "
    "duration_seconds double, error_message string, last_event_seq int"
)


def get_status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the status table, which keeps the row with the highest event sequence per run.

    This prevents a late-arriving start event from reopening a finished run.
    """
    return KeyedTable(
        spark, path, STATUS_SCHEMA, key=("run_id",), rank_by="last_event_seq"
    )


def maintain_run_statuses(
    events_df: DataFrame,
    status_table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert run statuses from each micro-batch, tolerating duplicate and out-of-order events."""

    def upsert_batch(batch_df: DataFrame) -> None:
        status_table.upsert(run_statuses(batch_df))
        status_table.compact()

    return start_foreach_batch(
        events_df, upsert_batch, checkpoint_dir, trigger_interval
    )
