"""Join helpers that broadcast only when a row count is known to be small, and shuffle otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowcast.schema import KEY_HASH

# Lookup rows hold a few numbers and short strings, so this many stay well under 100 MB.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``MAX_BROADCAST_ROWS``.

    Larger tables use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    return (
        F.broadcast(lookup_df)
        if row_count <= MAX_BROADCAST_ROWS
        else lookup_df.hint("merge")
    )


def anti_join_broadcast(
    incoming_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``, using broadcast joins.

    ``incoming_df`` must have at most ``MAX_BROADCAST_ROWS`` rows. An anti-join can only broadcast
    its right side, which here is the large table, so the incoming keys are first broadcast in a
    semi-join. Existing keys are unique, so the matches cannot outnumber the incoming rows.
    """
    join_keys = list(key)
    matched_keys_df = existing_df.select(join_keys).join(
        F.broadcast(incoming_df.select(join_keys)), join_keys, "left_semi"
    )
    return incoming_df.join(F.broadcast(matched_keys_df), join_keys, "left_anti")


def anti_join_bucketed(
    incoming_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in the bucketed table ``existing_df``.

    Both sides must have ``KEY_HASH``. ``incoming_df`` can be any size and is the only side
    shuffled, to match the existing buckets.
    """
    existing_keys_df = existing_df.select(
        F.col(KEY_HASH).alias("_hash"), F.struct(*key).alias("_key")
    )
    # Spark uses bucketing only if it covers all equi-join keys, so compare with a range predicate.
    same_key = F.struct(*key).between(F.col("_key"), F.col("_key"))
    same_hash = F.col(KEY_HASH) == F.col("_hash")
    return incoming_df.join(
        existing_keys_df.hint("merge"), same_hash & same_key, "left_anti"
    )
