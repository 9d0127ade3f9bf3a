"""Helpers for file-source streams and ``foreachBatch`` sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stowcast.schema import TABLE_SCHEMAS


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema ``TABLE_SCHEMAS[table_name]``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch's new or updated rows.

    With ``trigger_interval`` (such as ``"5 minutes"``) the query keeps running; otherwise it stops
    after processing all available data. Spark replays an unfinished batch after a restart, so
    ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
