"""Skew-resistant DataFrame helpers for aggregating, deduplicating and sampling by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowcast.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from stowcast.sources.scratch import materialize

# Joins spread a hot key's rows across up to this many salt buckets.
NUM_SALTS = 1024


def salt(*columns: Column | str) -> Column:
    """Return a salt in ``[0, NUM_SALTS)`` that is deterministic across task retries."""
    return F.pmod(F.hash(*columns), F.lit(NUM_SALTS))


def with_group_aggregates(
    df: DataFrame, key: str, salt_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add aggregates for each non-null ``key``, like a window partitioned by that key.

    A window would send all of a key's rows to one task. This instead aggregates before the shuffle
    and joins the result back to each salt bucket that has rows for the key. The result is never
    broadcast, because Spark's size estimate ignores the rows added by exploding the salts.
    """
    salted_df = df.withColumn("_salt", salt(*salt_cols))
    agg_df = salted_df.groupBy(key).agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    salted_agg_df = agg_df.withColumn("_salt", F.explode("_salt")).hint("merge")
    return salted_df.join(salted_agg_df, [key, "_salt"]).drop("_salt")


def deduplicate_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Return one row per ``key``. Keys must be non-null and ``df`` should be cheap to re-read.

    Keys are counted first so that wide rows are shuffled only if their key is duplicated.
    Duplicates are combined map-side before the shuffle, however many there are.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if not (num_duplicate_keys := duplicate_keys.count()):
        return df
    if num_duplicate_keys > MAX_BROADCAST_ROWS:
        return df.dropDuplicates(key)
    deduped_df = df.join(F.broadcast(duplicate_keys), key, "left_semi").dropDuplicates(
        key
    )
    return df.join(F.broadcast(duplicate_keys), key, "left_anti").unionByName(
        deduped_df
    )


def stratified_sample(df: DataFrame, stratum_col: str, per_stratum: int) -> DataFrame:
    """Sample up to ``per_stratum`` rows from each non-null stratum by hashing ``doc_id``.

    Adds ``weight``, the number of input rows each sampled row represents. Rows are downsampled
    before ranking, so the task that ranks a stratum receives only slightly more rows than it keeps.
    """
    sizes = materialize(df.groupBy(stratum_col).agg(F.count("*").alias("_size")))
    uniform_hash = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(2**52)) / 2**52
    downsampled_df = df.join(
        broadcast_if_small(sizes, sizes.count()), stratum_col
    ).filter(uniform_hash * F.col("_size") < 1.2 * per_stratum + 50)
    rank = F.row_number().over(
        Window.partitionBy(stratum_col).orderBy(uniform_hash, *df.columns)
    )
    weight = F.greatest(F.col("_size") / per_stratum, F.lit(1.0))
    ranked_df = downsampled_df.withColumns({"_rank": rank, "weight": weight})
    return ranked_df.filter(F.col("_rank") <= per_stratum).select(*df.columns, "weight")


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id, label`` row per id, dropping null, non-binary and conflicting labels."""
    valid_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("int").isin(0, 1)
    )
    label = F.col(label_col).cast("int")
    agg_df = valid_df.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("_most")
    )
    return agg_df.filter(F.col("label") == F.col("_most")).drop("_most")


def sample_texts(
    docs: DataFrame, df: DataFrame, stratum_col: str, per_stratum: int
) -> DataFrame:
    """Return a :func:`stratified_sample` of ``df`` joined to one ``text`` per id in ``docs``."""
    sample = materialize(stratified_sample(df, stratum_col, per_stratum))
    joined_df = docs.select("doc_id", "text").join(
        broadcast_if_small(sample, sample.count()), "doc_id"
    )
    texts = joined_df.groupBy(*sample.columns).agg(F.max("text").alias("text"))
    return materialize(
        texts.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )


def keep_group_representatives(
    docs: DataFrame, find_groups: Callable[[DataFrame], DataFrame], keep_id_col: str
) -> DataFrame:
    """Keep one representative row of ``docs`` per duplicate group, preserving all columns.

    ``find_groups`` must return each ``doc_id`` with its representative's id in ``keep_id_col``.
    It receives composite ids that include a hash of the text, so rows with a null or duplicate id
    can be distinguished. Rows with the same id and text are deduplicated.
    """
    composite_id = F.struct(
        F.col("doc_id").isNull().alias("absent"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("content"),
    )
    groups = find_groups(docs.select(composite_id.alias("doc_id"), "text"))
    is_kept = F.bool_or(F.col("doc_id") == F.col(keep_id_col))
    id_stats = groups.groupBy("doc_id").agg(
        is_kept.alias("stays"), F.count("*").alias("copies")
    )
    affected_ids = materialize(id_stats.filter(~F.col("stays") | (F.col("copies") > 1)))
    num_affected, num_repeated = affected_ids.agg(
        F.count("*"), F.count_if("stays")
    ).first()

    keyed_df = docs.select(composite_id.alias("doc_id"), F.struct("*").alias("row"))
    result_df = keyed_df.join(
        broadcast_if_small(affected_ids, num_affected), "doc_id", "left_anti"
    )
    if num_repeated:
        repeated_ids = broadcast_if_small(affected_ids.filter("stays"), num_repeated)
        duplicates_df = keyed_df.join(repeated_ids, "doc_id", "left_semi")
        result_df = result_df.unionByName(duplicates_df.dropDuplicates(["doc_id"]))
    return result_df.select("row.*")
