"""Tests for token file round trips, selective reads and corruption detection."""

import io
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from stowcast.llm.seekable import CorruptShardError, ShardReader, ShardWriter
from stowcast.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, make_prose

DOCUMENTS = [(-3, [1, 2, 0]), (4, [70_000, 0]), (4, [9] * 500), (None, [0])]


def make_shard_bytes() -> bytes:
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, id_width=4)
    for doc_id, token_ids in DOCUMENTS:
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return buffer.getvalue()


def read_shard_documents(content: bytes) -> list[tuple]:
    reader = ShardReader(pa.BufferReader(content))
    return list(
        zip(
            reader.doc_ids,
            (
                token_ids.tolist()
                for token_ids in reader.read(range(len(reader.doc_ids)))
            ),
        )
    )


def test_shard_is_valid_zstandard_file_with_seek_table():
    content = make_shard_bytes()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == [
        token_id for _, token_ids in DOCUMENTS for token_id in token_ids
    ]
    assert struct.unpack("<IBI", content[-9:]) == (len(DOCUMENTS) + 1, 0x80, 0x8F92EAB1)
    assert read_shard_documents(content) == DOCUMENTS


def test_corrupt_shard_never_returns_wrong_documents():
    content = make_shard_bytes()
    # Deliberately corrupt each copy by flipping a bit in one byte or by truncating it.
    bit_flipped_copies = [
        content[:i] + bytes([content[i] ^ 0x10]) + content[i + 1 :]
        for i in range(len(content))
    ]
    num_detected = 0
    for corrupted in [*bit_flipped_copies, *(content[:i] for i in range(len(content)))]:
        try:
            assert read_shard_documents(corrupted) == DOCUMENTS
        except CorruptShardError:
            num_detected += 1
    assert num_detected > 1.8 * len(content)


@pytest.mark.parametrize("end_id", [0, 100_000])
def test_round_trip_returns_sorted_documents_with_token_offsets(
    spark, documents, tokenizer, library_ids, tmp_path, end_id
):
    rows = EDGE_CASE_ROWS + [(i * 7 % 100, make_prose(i, i)) for i in range(100)]
    output_dir = str(tmp_path / "token store")
    manifest_df = write_token_files(
        documents(rows), output_dir, tokenizer, end_id, shard_bytes=500
    )
    assert manifest_df.count() > 16

    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows)]
    )[:-1].tolist()
    assert all(row.n_tokens == len(row.token_ids) for row in stored_rows)
    assert to_multiset(
        [(row.doc_id, *row.token_ids) for row in stored_rows]
    ) == to_multiset([(doc_id, *library_ids(text), end_id) for doc_id, text in rows])


def test_reads_only_requested_frames_from_shards_in_manifest(
    spark, documents, tokenizer, library_ids, tmp_path
):
    write_token_files(
        documents([(n, make_prose(n)) for n in range(80)]), str(tmp_path), tokenizer, 0
    )
    shard_paths = list(Path(tmp_path, "shards").iterdir())
    first_id, second_id = ShardReader(pa.memory_map(str(shard_paths[0]))).doc_ids[:2]

    # Deliberately corrupt one frame of the first shard and all other shards, and add a corrupt
    # orphan file such as a failed task would leave behind.
    shard_paths[0].write_bytes(b"\0" * 20 + shard_paths[0].read_bytes()[20:])
    for shard_path in [*shard_paths[1:], tmp_path / "shards" / "leftover.zst"]:
        shard_path.write_bytes(b"broken")

    (row,) = read_token_files(spark, str(tmp_path), [second_id, 12345]).collect()
    assert (row.doc_id, row.token_ids) == (
        second_id,
        [*library_ids(make_prose(second_id)), 0],
    )
    with pytest.raises(Exception, match="CorruptShardError"):
        read_token_files(spark, str(tmp_path), [first_id]).collect()


def test_empty_input_produces_empty_token_store(spark, documents, tokenizer, tmp_path):
    assert write_token_files(documents([]), str(tmp_path), tokenizer, 0).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
