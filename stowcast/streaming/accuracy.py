"""Incrementally update forecast accuracy per segment from a stream of weekly predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stowcast.operators.accuracy import compute_graded_accuracy, stack_predictions
from stowcast.sources.keyed_table import KeyedTable
from stowcast.streaming.feeds import start_foreach_batch

_METRICS_DDL = (
    "row_count bigint, mae double, rmse double, wmape double, forecast_bias double, "
    "wmape_status string"
)


def accuracy_table(
    spark: SparkSession, path: str, group_by: tuple[str, ...] = ("whseid",)
) -> KeyedTable:
    """Return the accuracy table, keyed by the series key columns in ``group_by``."""
    keys_ddl = ", ".join(f"{key} string" for key in group_by)
    return KeyedTable(spark, path, f"{keys_ddl}, {_METRICS_DDL}", key=group_by)


def maintain_accuracy(
    predictions_df: DataFrame,
    target: str,
    metrics_table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert accuracy metrics for the segments that each micro-batch changes.

    The streaming state is a few running sums per segment. Each batch writes totals rather than
    deltas, so replaying it after a restart does not double-count.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        metrics_table.upsert(batch_df)
        metrics_table.compact()

    metrics_df = compute_graded_accuracy(
        stack_predictions({target: predictions_df}), *metrics_table.key
    )
    return start_foreach_batch(
        metrics_df, upsert_batch, checkpoint_dir, trigger_interval
    )
