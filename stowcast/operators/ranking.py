"""Row numbering and argmax helpers that avoid shuffling a whole group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowcast.operators.joins import broadcast_if_small
from stowcast.sources.scratch import materialize

PARTITION_ID_COLUMN = "_block"

# monotonically_increasing_id stores a row's offset within its partition in the lowest 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def sort_with_partition_offsets(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort globally, adding ``PARTITION_ID_COLUMN`` and the offset within it as ``_place``.

    The result is materialized because range partition bounds are sampled, and would differ if
    the sort were recomputed.
    """
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    sorted_df = df.orderBy(*order_by)
    return materialize(
        sorted_df.withColumns(
            {PARTITION_ID_COLUMN: F.spark_partition_id(), "_place": row_offset}
        )
    )


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number in ``order_by`` order within each group.

    ``row_number`` would sort each group in a single task. Instead, this adds a row's offset in its
    sorted partition to the sizes of the preceding partitions. Only partition counts are collected.
    """
    sorted_df = sort_with_partition_offsets(df, [*group_keys, *order_by]).withColumn(
        "_group", F.struct(*group_keys)
    )
    group_count = F.count_distinct("_group") if group_keys else F.lit(1)
    partition_stats = (
        sorted_df.groupBy(PARTITION_ID_COLUMN).agg(F.count("*"), group_count).collect()
    )
    sizes = {partition_id: size for partition_id, size, _ in partition_stats}
    starts = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    partition_start = F.expr(
        f"array({', '.join(f'{start}L' for start in starts)})[{PARTITION_ID_COLUMN}]"
    )
    numbered_df = sorted_df.withColumn("position", partition_start + F.col("_place"))

    if group_keys:
        group_offsets_df = numbered_df.groupBy("_group").agg(
            (F.min("position") - 1).alias("_before")
        )
        max_groups = sum(count for _, _, count in partition_stats)
        numbered_df = numbered_df.join(
            broadcast_if_small(group_offsets_df, max_groups), "_group"
        ).withColumn("position", F.col("position") - F.col("_before"))
    return numbered_df.select(*df.columns, "position")


def argmax_label(label: Column | str, value: Column | str) -> Column:
    """Aggregate to the label with the largest value, breaking ties by the smallest label."""
    sort_key = F.struct(F.negative(value).alias("shortfall"), label)
    return F.min_by(label, F.when(F.isnotnull(value), sort_key))


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, reduced map-side before the shuffle."""
    value_columns = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*").select(*df.columns)
