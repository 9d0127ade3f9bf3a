"""Incrementally update the cleaned and weekly tables as shipment files arrive.

A line may arrive months late or be resent years later, so no watermark is safe, and streaming
state would have to hold every shipment ever seen. These queries are therefore stateless. Each
micro-batch is deduplicated against only the affected months of the cleaned table, and only its
new shipments are aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stowcast.plans.shipment_store import ShipmentStore
from stowcast.streaming.feeds import start_foreach_batch


def maintain_cleaned_table(
    lines_df: DataFrame,
    store: ShipmentStore,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming lines and append each shipment to the cleaned table exactly once."""
    return start_foreach_batch(
        lines_df, store.add_shipments, checkpoint_dir, trigger_interval
    )


def maintain_weekly_table(
    lines_df: DataFrame,
    store: ShipmentStore,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the cleaned table and upsert the weeks each micro-batch changes, regardless of age."""
    return start_foreach_batch(lines_df, store.merge, checkpoint_dir, trigger_interval)
