"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Texts are duplicates if they are identical after removing ASCII whitespace. A text's key is a hash
of the remaining bytes. The key's leading bits select a directory slot, which points to a bucket.

* A bucket with too much distinct text is split, and the directory doubles to address both halves.
* A bucket full of duplicates cannot be split, so its rows are spread across overflow pages.
* Each task owns a key range. It chains the texts that share a key and compares their bytes,
  so a hash collision never produces a false duplicate.

Texts are shuffled once. The module uses only DataFrame operations, so everything runs in the JVM.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowcast.llm.groups import keep_group_representatives
from stowcast.sources.scratch import materialize, new_scratch_path
from stowcast.sources.tables import (
    read_stored_table,
    write_and_reload,
    table_path,
    write_table,
)

WHITESPACE = " \t\n\x0b\x0c\r"

# The directory has at most 2 ** MAX_DEPTH slots of three integers, which bounds its broadcast size.
# With buckets of MAX_BUCKET_BYTES it can address 512 TB; any excess goes to overflow pages.
MAX_DEPTH = 21
MAX_BUCKET_BYTES = 256 * 2**20

_MIN_BUCKET_BYTES = 64 * 2**10
_BUCKETS_PER_PARTITION = 4
_ENTRY_BYTES = 64
_KEY_WIDTH = 63


@dataclass(frozen=True)
class IndexLayout:
    """Index partitioning settings. These do not affect which rows are considered duplicates."""

    bucket_bytes: int | None = None
    """Capacity of a bucket or page. Defaults to a quarter of the data per shuffle partition."""
    key_bits: int = _KEY_WIDTH
    """Number of hash bits kept in a key. Fewer bits produce longer collision chains."""


def _normalized_text() -> Column:
    text = F.coalesce(F.col("text"), F.lit(""))
    for char in WHITESPACE:
        text = F.replace(text, F.lit(char))
    return text.cast("binary")


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    length = F.zeroifnull(F.length("text")).alias("length")
    leading_bits = F.shiftrightunsigned(F.xxhash64("content"), 64 - key_bits)
    normalized_df = docs.select("doc_id", length, _normalized_text().alias("content"))
    return normalized_df.withColumn(
        "key", F.shiftleft(leading_bits, _KEY_WIDTH - key_bits)
    )


def _directory_slot(depth: int) -> Column:
    return F.shiftright("key", _KEY_WIDTH - depth).alias("slot")


def _compute_slot_stats(keyed_df: DataFrame) -> DataFrame:
    """Return the minimum key and total, distinct and largest entry bytes per ``MAX_DEPTH`` slot."""
    size = F.octet_length("content") + F.lit(_ENTRY_BYTES).cast("long")
    key_stats = keyed_df.groupBy("key").agg(
        F.sum(size).alias("load"), F.max(size).alias("size")
    )
    return key_stats.groupBy(_directory_slot(MAX_DEPTH)).agg(
        F.min("key").alias("key"),
        F.sum("load").alias("load"),
        F.sum("size").alias("distinct_load"),
        F.max("size").alias("largest"),
    )


def _double_directory(directory: DataFrame) -> DataFrame:
    """Split each slot in two. Both keep the same bucket unless it is overfull and must split."""
    child_slots = F.array(F.col("slot") * 2, F.col("slot") * 2 + 1)
    slots = directory.withColumn("slot", F.explode(child_slots))
    bucket = F.when(F.col("overfull"), F.col("slot")).otherwise(F.col("bucket") * 2)
    local_depth = F.col("local_depth") + F.col("overfull").cast("int")
    return slots.select(
        "slot", bucket.alias("bucket"), local_depth.alias("local_depth")
    )


def _directory(
    keyed_df: DataFrame, bucket_bytes: int | None, num_partitions: int
) -> tuple[DataFrame, int]:
    """Return the directory (``slot, bucket, local_depth, pages``) and its global depth.

    Each bucket is identified by its first slot.
    """
    slot_stats = materialize(_compute_slot_stats(keyed_df))
    total_bytes = slot_stats.agg(F.sum("distinct_load")).first()[0] or 1
    target_bytes = total_bytes // (num_partitions * _BUCKETS_PER_PARTITION)
    capacity = bucket_bytes or min(
        max(target_bytes, _MIN_BUCKET_BYTES), MAX_BUCKET_BYTES
    )

    # Start at the smallest depth at which the average bucket is not overfull.
    depth = min(max(math.ceil(math.log2(total_bytes / capacity)), 0), MAX_DEPTH)
    directory = keyed_df.sparkSession.range(2**depth).select(
        F.col("id").alias("slot"),
        F.col("id").alias("bucket"),
        F.lit(depth).alias("local_depth"),
    )
    while True:
        bucketed_df = slot_stats.withColumn("slot", _directory_slot(depth)).join(
            F.broadcast(directory), "slot"
        )
        bucket_stats = bucketed_df.groupBy("bucket").agg(
            # Exclude the largest text, since splitting cannot shrink a single oversized entry.
            (F.sum("distinct_load") - F.max("largest") > capacity).alias("overfull"),
            F.round(F.sum("load") / capacity).cast("long").alias("pages"),
        )
        directory = materialize(
            directory.join(F.broadcast(bucket_stats), "bucket", "left")
            .fillna({"overfull": False})
            .withColumn("pages", F.greatest("pages", F.lit(1)))
        )
        if depth == MAX_DEPTH or directory.filter("overfull").isEmpty():
            return directory.drop("overfull"), depth
        directory = _double_directory(directory)
        depth = depth + 1


def _dedup_sort_key() -> Column:
    """Return the sort key for duplicates: longest original text, then smallest id, nulls last."""
    return F.struct(
        F.negative("length").alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    )


def _resolve_hash_collisions(partitioned_df: DataFrame) -> DataFrame:
    """Rank the distinct texts per key and page, and pick a representative row for each text."""
    key_window = Window.partitionBy("owner", "key", "page").orderBy("content")
    content_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked_df = partitioned_df.withColumns(
        {
            "link": F.dense_rank().over(key_window),
            "copies": F.count("*").over(content_window),
            "best": F.min(_dedup_sort_key()).over(content_window),
            "first_place": F.rank().over(key_window),
            "place": F.row_number().over(
                key_window.orderBy("content", _dedup_sort_key())
            ),
        }
    )
    is_representative = F.col("place") == F.col("first_place")
    return ranked_df.select(
        *("bucket", "key", "page", "link", "overflows", "doc_id", "copies", "best"),
        is_representative.alias("leads"),
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("overflows") & is_representative, F.col("content")).alias(
            "witness"
        ),
    )


def build_index(
    docs: DataFrame, index_dir: str, layout: IndexLayout = IndexLayout()
) -> None:
    """Write the ``directory`` and ``entries`` tables (one entry per row) to shared storage."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = _with_hash_key(docs, layout.key_bits)
    directory, depth = _directory(keyed_df, layout.bucket_bytes, num_partitions)
    directory = write_and_reload(directory, table_path(index_dir, "directory"))

    # Assign a bucket's overflow pages to the partitions that follow its own.
    partition_id = F.pmod(
        F.shiftright(F.col("bucket") * num_partitions, depth) + F.col("page"),
        F.lit(num_partitions),
    )
    assigned_df = (
        keyed_df.withColumn("slot", _directory_slot(depth))
        .join(F.broadcast(directory.drop("local_depth")), "slot", "left")
        .withColumn("page", F.pmod(F.xxhash64("doc_id"), F.col("pages")))
        .withColumns(
            {"overflows": F.col("pages") > 1, "owner": partition_id.cast("int")}
        )
    )
    write_table(
        _resolve_hash_collisions(assigned_df.repartitionById(num_partitions, "owner")),
        table_path(index_dir, "entries"),
    )


def read_duplicate_groups(spark: SparkSession, index_dir: str) -> DataFrame:
    """Read the result of :func:`find_exact_duplicates` from a stored index."""
    entries = read_stored_table(spark, table_path(index_dir, "entries"))

    # Each page of an overflowing bucket stores one copy per text (``witness``) to match across pages.
    representatives = entries.filter(F.col("overflows") & F.col("leads"))
    group_stats = representatives.groupBy("key", "witness").agg(
        F.sum("copies").alias("copies"), F.min("best").alias("best")
    )
    join_keys = ["key", "page", "link"]
    page_groups = representatives.select(*join_keys, "witness").join(
        group_stats, ["key", "witness"]
    )
    overflow_df = entries.filter("overflows").drop("copies", "best", "witness")
    resolved_df = (
        entries.filter(~F.col("overflows"))
        .drop("witness")
        .unionByName(overflow_df.join(page_groups.drop("witness"), join_keys))
    )
    return resolved_df.select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("best.doc_id"))).alias(
            "kept"
        ),
        "text_sha256",
    )


def find_exact_duplicates(
    docs: DataFrame, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Each duplicate group keeps the row with the most code points in its original text, breaking
    ties by smallest id with nulls last. Exactly one row per group is marked ``kept``, even if rows
    are identical. Null, empty and whitespace-only texts form one group. Texts are compared in full
    regardless of length, and an empty input produces an empty result.
    """
    index_dir = new_scratch_path(docs.sparkSession, "hash-index")
    build_index(docs, index_dir, layout)
    return read_duplicate_groups(docs.sparkSession, index_dir)


def drop_exact_duplicates(
    docs: DataFrame, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns."""
    return keep_group_representatives(
        docs, lambda df: find_exact_duplicates(df, layout), "keep_id"
    )
