"""Store a corpus as token ids in seekable shards, and read back all or selected documents.

A store is a directory with ``shards/*.zst`` (see :mod:`stowcast.llm.seekable`) and a manifest.
Each task attempt gives its shards unique names, and the manifest lists only shards from attempts
that Spark accepted. A lost executor therefore leaves at most orphan files, which are never read.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowcast.llm.ragged import sizes_to_offsets, to_binary_array, to_list_array
from stowcast.llm.seekable import ShardReader, ShardWriter
from stowcast.llm.tasks import BATCH_BYTES, batch_slices, prepare_workers, sanitize_text
from stowcast.llm.tokenizing import TokenizerFile
from stowcast.sources import files
from stowcast.sources.scratch import materialize
from stowcast.sources.tables import read_stored_table, write_and_reload, table_path

_MANIFEST_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, documents long, tokens long"
)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for row_slice in batch_slices(batch["text"]):
            token_ids, offsets = tokenizer.encode(batch["text"][row_slice])
            token_ids, offsets = np.insert(
                token_ids, offsets[1:], end_id
            ), offsets + np.arange(len(offsets))
            doc_tokens = (
                token_ids[start:stop] for start, stop in pairwise(offsets.tolist())
            )
            yield from zip(batch["doc_id"][row_slice].to_pylist(), doc_tokens)


def write_token_files(
    docs: DataFrame,
    store_dir: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Write each full text's token ids plus ``end_id``, sorted by doc_id, and return the manifest.

    The manifest has one row per shard: its name, doc_id range, ``documents`` and ``tokens`` counts,
    global token offset (``start``) and tokenizer version. A null or empty text is stored as just
    ``end_id``. Rows with duplicate ids are all written, in a deterministic order, and null ids sort
    last. Empty input gives an empty store. Executors need access to ``store_dir`` through PyArrow.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    shards_uri = files.to_pyarrow_uri(docs.sparkSession, f"{store_dir}/shards")
    id_width = 2 if max(tokenizer.largest_id(), end_id) < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shards_dir = FileSystem.from_uri(shards_uri)
        fs.create_dir(shards_dir)
        documents = _encode_documents(batches, tokenizer, end_id)
        for first_doc in documents:
            shard_name = f"{uuid.uuid4().hex}.zst"
            last_id = None
            with fs.open_output_stream(
                f"{shards_dir}/{shard_name}", None, BATCH_BYTES
            ) as file:
                writer = ShardWriter(file, id_width)
                for doc_id, token_ids in chain([first_doc], documents):
                    writer.add(doc_id, token_ids)
                    last_id = last_id if doc_id is None else doc_id
                    if writer.size >= shard_bytes:
                        break
                writer.finish()
            stats = {"first_doc_id": first_doc[0], "last_doc_id": last_id}
            stats |= {"documents": writer.documents, "tokens": writer.tokens}
            columns = {
                key: pa.array([value], pa.int64()) for key, value in stats.items()
            }
            yield pa.record_batch({"shard": [shard_name], **columns})

    prepare_workers()
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sanitized = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_docs = sanitized.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    numbered_shards = materialize(
        shards.withColumn("number", F.monotonically_increasing_id())
    )

    # This unpartitioned window sees one row per shard: about 300,000 small rows for 100 TB of text.
    preceding_shards = Window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = numbered_shards.withColumns(
        {
            "start": F.coalesce(F.sum("tokens").over(preceding_shards), F.lit(0)),
            "tokenizer_version": F.lit(tokenizer.version),
        }
    )
    return write_and_reload(manifest.drop("number"), table_path(store_dir, "manifest"))


def _read_shard(
    reader: ShardReader,
    shard_offset: int,
    requested_ids: frozenset[int] | None,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    frames = np.flatnonzero(
        [requested_ids is None or doc_id in requested_ids for doc_id in reader.doc_ids]
    )
    doc_ids = pa.array(reader.doc_ids, pa.int64())
    token_counts = np.diff(reader.token_bounds)
    batch_ids = sizes_to_offsets(token_counts[frames])[:-1] // BATCH_BYTES
    for chunk in filter(len, np.split(frames, np.flatnonzero(np.diff(batch_ids)) + 1)):
        token_ids = np.concatenate(list(reader.read(chunk))).astype("<i4")
        offsets = sizes_to_offsets(token_counts[chunk])
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(chunk),
                "start": shard_offset + reader.token_bounds[chunk],
                "n_tokens": token_counts[chunk],
                "token_ids": (
                    to_binary_array(token_ids, offsets)
                    if packed
                    else to_list_array(token_ids, offsets)
                ),
            }
        )


def read_token_files(
    spark: SparkSession,
    store_dir: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids`` for the given documents, or for all by default.

    ``start`` is the document's global token offset in the store. Shards are pruned by doc_id range,
    and only the requested frames are decompressed. An id that is not in the store returns no row,
    and a corrupt frame raises an error. With ``packed``, the token ids are returned as a single
    binary value of little-endian unsigned 32-bit integers.
    """
    shards_uri = files.to_pyarrow_uri(spark, f"{store_dir}/shards")
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    sorted_ids = np.array(sorted(requested_ids or ()), np.int64)

    def should_read_shard(first_id: int | None, last_id: int | None) -> bool:
        if requested_ids is None or first_id is None:
            return requested_ids is None
        return np.searchsorted(sorted_ids, first_id) < np.searchsorted(
            sorted_ids, last_id, "right"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shards_dir = FileSystem.from_uri(shards_uri)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            if should_read_shard(row["first_doc_id"], row["last_doc_id"]):
                with fs.open_input_file(f"{shards_dir}/{row['shard']}") as file:
                    yield from _read_shard(
                        ShardReader(file), row["start"], requested_ids, packed
                    )

    prepare_workers()
    manifest = read_stored_table(spark, table_path(store_dir, "manifest"))
    token_ids_type = "binary" if packed else "array<int>"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition,
        f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}",
    )
