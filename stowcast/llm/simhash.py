"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and deletion variants.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least
one segment differs in at most one bit. The two therefore share a signature: that segment, either
exact or with one bit replaced by a wildcard. An equi-join on signatures finds candidate pairs, and
a bit count verifies them. Segments are twice as long as the usual ``k + 1`` exact-match blocks,
which keeps random collisions rare even across billions of documents.

Identical fingerprints collapse into one node, so exact duplicates add no cost. Hot buckets
(signatures shared by very many fingerprints) are excluded from the self-join; their members are
linked through midpoints instead, which is also exact.

Spark estimates an exploded table at about its pre-explode size and would broadcast millions of
rows through the driver, so every join on exploded rows has a sort-merge join hint.
"""

from collections.abc import Collection
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowcast.llm.components import connected_components
from stowcast.llm.groups import keep_group_representatives, salt, with_group_aggregates
from stowcast.llm.hashing import xxh64_spans
from stowcast.llm.ragged import sizes_to_offsets, from_binary_array, offsets_to_row_ids
from stowcast.llm.tasks import map_text
from stowcast.operators.joins import broadcast_if_small
from stowcast.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle, and each text's offsets into the hashes."""
    content, offsets = from_binary_array(pc.ascii_lower(texts))
    content = np.insert(content, offsets[1:], 0x20)
    offsets = offsets + np.arange(len(offsets))
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    is_word_end = is_space & ~np.roll(is_space, 1)
    content[is_space] = 0x20
    normalized = content[~is_space | is_word_end]

    word_starts = np.append(0, np.flatnonzero(normalized == 0x20) + 1)
    word_offsets = np.searchsorted(np.flatnonzero(is_word_end), offsets)
    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_offsets = sizes_to_offsets(
        np.where(word_counts > 0, word_counts - widths + 1, 0)
    )
    row_ids = offsets_to_row_ids(shingle_offsets)
    first_word = np.arange(len(row_ids)) + (word_offsets - shingle_offsets)[row_ids]
    starts = word_starts[first_word]
    stops = word_starts[first_word + widths[row_ids]] - 1
    return xxh64_spans(normalized.tobytes(), starts, stops, _SEED), shingle_offsets


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each text, the bits that are set in more than half of its hashes."""
    num_texts = len(offsets) - 1
    bin_starts = offsets_to_row_ids(offsets) * 256
    bit_counts = [
        np.bincount(bin_starts + byte, minlength=num_texts * 256).reshape(
            num_texts, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, with the 64-bit SimHash stored as a long.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. Every shingle in the
    full text counts, including repeats. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_majority_bits(*_shingle_hashes(texts, shingle_words)))

    return docs.select("doc_id", map_text(simhash_batch, "long").alias("fingerprint"))


def _bitmask(bits: Collection[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return (
        sum(1 << bit for bit in bits)
        - (_FINGERPRINT_BITS - 1 in bits) * 2**_FINGERPRINT_BITS
    )


def _build_signatures(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into signatures, adding ``segment, variant, rest, side``.

    Each segment has one exact signature, plus one per bit with that bit as a wildcard. ``side`` is
    the value of the wildcard bit, or null for an exact signature.
    """
    num_segments = max_distance // 2 + 1
    boundaries = [
        _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
    ]
    masks = [
        (segment, _bitmask(set(range(start, stop)) - wildcard), _bitmask(wildcard))
        for segment, (start, stop) in enumerate(pairwise(boundaries))
        for wildcard in [set(), *({bit} for bit in range(start, stop))]
    ]
    variants_sql = ", ".join(
        f"struct({segment} AS segment, {variant} AS variant, {keep_mask}L AS kept, {wildcard_mask}L AS wildcard)"
        for variant, (segment, keep_mask, wildcard_mask) in enumerate(masks)
    )
    is_wildcard_bit_set = F.col("fingerprint").bitwiseAND(F.col("wildcard")) != 0
    return nodes.select("*", F.inline(F.expr(f"array({variants_sql})"))).select(
        *nodes.columns,
        "segment",
        "variant",
        F.col("fingerprint").bitwiseAND(F.col("kept")).alias("rest"),
        F.when(F.col("wildcard") != 0, is_wildcard_bit_set).alias("side"),
    )


def _find_hot_buckets(
    signatures: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return ``variant, rest`` for segments exceeding ``max_bucket`` and their wildcard variants.

    A wildcard variant covers only two segment values, so counting exact signatures is enough.
    """
    exact = signatures.filter(F.col("side").isNull())
    bucket_sizes = exact.groupBy(
        F.col("segment").alias("full"), F.col("rest").alias("fingerprint")
    ).count()
    variants = _build_signatures(
        bucket_sizes.filter(F.col("count") > max_bucket), max_distance
    )
    return (
        variants.filter(F.col("segment") == F.col("full"))
        .select("variant", "rest")
        .distinct()
    )


def _find_verified_pairs(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on signature and keep the pairs within Hamming distance ``max_distance``.

    Pairs that agree on the wildcard bit also share the exact signature, so wildcard signatures
    are only joined where that bit differs.
    """
    is_exact = F.col("side").isNull()
    left = signatures.filter(is_exact | ~F.col("side")).withColumnRenamed(
        "fingerprint", "left"
    )
    right = signatures.filter(is_exact | F.col("side")).withColumnRenamed(
        "fingerprint", "right"
    )
    distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    pairs = left.drop("side").join(
        right.drop("side").hint("merge"), ["variant", "rest"]
    )
    return pairs.filter(distance.between(1, max_distance)).select("left", "right")


def _link_via_midpoints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give the same components as all near pairs, without enumerating the pairs.

    Two near fingerprints have a midpoint within ``max_distance // 2`` bits of one and within the
    remaining distance of the other. Each is linked to the smallest fingerprint near that midpoint.
    """

    def hamming_neighbors(radius: int) -> DataFrame:
        flips = (
            bits
            for size in range(radius + 1)
            for bits in combinations(range(_FINGERPRINT_BITS), size)
        )
        masks = F.expr(f"array({', '.join(f'{_bitmask(bits)}L' for bits in flips)})")
        exploded = nodes.select("fingerprint", F.explode(masks).alias("flips"))
        midpoint = F.col("fingerprint").bitwiseXOR(F.col("flips"))
        return exploded.select(
            midpoint.alias("midpoint"), F.col("fingerprint").alias("left")
        )

    inner_radius = max_distance // 2
    min_per_midpoint = (
        hamming_neighbors(inner_radius)
        .groupBy("midpoint")
        .agg(F.min("left").alias("right"))
    )
    edges = hamming_neighbors(max_distance - inner_radius).join(
        min_per_midpoint.hint("merge"), "midpoint"
    )
    return edges.select("left", "right")


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int = 2, max_bucket: int = 128
) -> DataFrame:
    """Return ``left, right`` edges connecting distinct fingerprints within ``max_distance`` bits.

    A segment shared by more than ``max_bucket`` fingerprints is a hot bucket. Its members are
    linked through midpoints rather than pairwise, so ``max_bucket`` affects the cost but not the
    connected components.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must lie between 0 and 6")
    bucket_keys = ["variant", "rest"]
    # Each node explodes into dozens of rows, so use more partitions than the input size suggests.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = nodes.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    signatures = _build_signatures(repartitioned, max_distance)
    hot_buckets = materialize(_find_hot_buckets(signatures, max_distance, max_bucket))
    if not (num_hot_buckets := hot_buckets.count()):
        return _find_verified_pairs(signatures, max_distance)

    hot_buckets = broadcast_if_small(hot_buckets, num_hot_buckets)
    pairs = _find_verified_pairs(
        signatures.join(hot_buckets, bucket_keys, "left_anti"), max_distance
    )
    hot_nodes = (
        signatures.join(hot_buckets, bucket_keys, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return pairs.unionByName(_link_via_midpoints(hot_nodes, max_distance))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 128,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicate rows.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Rows with a null id are
    linked normally but never supply the component id. Null, empty and whitespace-only texts have
    fingerprint zero and are also linked normally. Empty input gives an empty result.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words).withColumn("salt", salt("doc_id"))
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.collect_set("salt").alias("salts")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(nodes, max_distance, max_bucket)
    ).hint("merge")
    nodes_with_root = nodes.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select(*nodes.columns, F.coalesce("root", "fingerprint").alias("root"))
    component_id = F.min("first_id").alias("component_id")
    components = with_group_aggregates(
        materialize(nodes_with_root), "root", ["fingerprint"], component_id
    )
    lookup = components.select(
        "fingerprint", F.explode("salts").alias("salt"), "component_id"
    )
    joined = fingerprints.join(lookup.hint("merge"), ["fingerprint", "salt"])
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns."""
    return keep_group_representatives(
        docs,
        lambda df: find_near_duplicates(df, shingle_words, max_distance),
        "component_id",
    )
