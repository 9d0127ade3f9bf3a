"""Token shards in Zstandard's seekable format, with one independent frame per document.

A shard contains, in order:

1. one Zstandard frame per document, holding its token ids as little-endian unsigned integers;
2. the directory, a skippable frame with the token id width and the document ids as signed 64-bit
   integers (documents past the end of that list have a null id);
3. the seek table, a skippable frame with each preceding frame's compressed size, decompressed size
   and checksum (the low 32 bits of XXH64), followed by the frame count and a magic number.

As a result, ``zstd -d`` outputs all token ids in a shard, while a reader that starts from the
footer can fetch and decompress only the frames it needs.
"""

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from stowcast.errors import InvalidDataError
from stowcast.llm.ragged import sizes_to_offsets

# Constants from the Zstandard seekable format, version 0.1.0.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_DIRECTORY_MAGIC = 0x184D2A50
_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_SEEK_TABLE_FOOTER = struct.Struct("<IBI")

# Adjacent frames are coalesced into reads of about this size.
_READ_BYTES = 4 * 2**20


class CorruptShardError(InvalidDataError):
    """Raised when a shard is truncated or corrupted."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class ShardWriter:
    """Appends documents to an open file. Documents with a null id must be added last."""

    def __init__(self, file: BinaryIO, id_width: int, level: int = 3):
        self._file, self._id_width = file, id_width
        self._compress = zstandard.ZstdCompressor(level).compress
        self._entries = bytearray()
        self._directory = bytearray([id_width])
        self.documents = self.tokens = self.size = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(f"<u{self._id_width}").tobytes()
        self._append(self._compress(content), content)
        self._directory += b"" if doc_id is None else struct.pack("<q", doc_id)
        self.documents += 1
        self.tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document id directory and the seek table."""
        payload = self._directory + struct.pack("<I", _checksum(self._directory))
        self._append(_pack_skippable_frame(_DIRECTORY_MAGIC, payload), b"")
        footer = _SEEK_TABLE_FOOTER.pack(
            self.documents + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._file.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries += _SEEK_TABLE_ENTRY.pack(
            len(frame), len(content), _checksum(content)
        )
        self.size += len(frame) + _SEEK_TABLE_ENTRY.size


class ShardReader:
    """Random-access shard reader. Opening a shard reads only its directory and seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _SEEK_TABLE_FOOTER.size
        num_frames, flags, magic = _SEEK_TABLE_FOOTER.unpack(
            self._fetch(footer_offset, file.size())
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC) or not num_frames:
            raise CorruptShardError("The shard does not end with a seek table")
        entries_offset = footer_offset - num_frames * _SEEK_TABLE_ENTRY.size
        entries = np.frombuffer(
            self._fetch(entries_offset, footer_offset), "<u4"
        ).reshape(num_frames, 3)
        self._frame_bounds = sizes_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        if self._frame_bounds[-1] != entries_offset - _SKIPPABLE_HEADER.size:
            raise CorruptShardError("The seek table does not fit the size of the shard")

        payload = self._fetch(*self._frame_bounds[-2:])[_SKIPPABLE_HEADER.size :]
        directory = payload[:-4]
        if payload[-4:] != struct.pack("<I", _checksum(directory)):
            raise CorruptShardError("The shard's list of documents fails its checksum")
        self._dtype = np.dtype(f"<u{directory[0]}")
        non_null_ids = np.frombuffer(directory, "<i8", offset=1).tolist()
        self.doc_ids: list[int | None] = non_null_ids + [None] * (
            num_frames - 1 - len(non_null_ids)
        )
        self.token_bounds = sizes_to_offsets(entries[:-1, 1] // self._dtype.itemsize)

    def read(self, frame_indices: Sequence[int]) -> Iterator[np.ndarray]:
        """Yield the token ids of the documents at the given indices, verifying their checksums."""
        frame_indices = np.asarray(frame_indices, np.int64)
        is_split = (np.diff(frame_indices) != 1) | (
            np.diff(self._frame_bounds[frame_indices] // _READ_BYTES) != 0
        )
        for run in (
            np.split(frame_indices, np.flatnonzero(is_split) + 1)
            if len(frame_indices)
            else ()
        ):
            offsets = self._frame_bounds[run[0] : run[-1] + 2]
            buffer = self._fetch(offsets[0], offsets[-1])
            offsets = (offsets - offsets[0]).tolist()
            decompressor = zstandard.ZstdDecompressor()
            for frame_index, start, stop in zip(run.tolist(), offsets, offsets[1:]):
                yield self._decode(frame_index, buffer[start:stop], decompressor)

    def _decode(
        self,
        frame_index: int,
        compressed: bytes,
        decompressor: zstandard.ZstdDecompressor,
    ) -> np.ndarray:
        expected_size = (
            self.token_bounds[frame_index + 1] - self.token_bounds[frame_index]
        ) * self._dtype.itemsize
        try:
            size_matches = zstandard.frame_content_size(compressed) == expected_size
            content = decompressor.decompress(compressed) if size_matches else None
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"Frame {frame_index} cannot be decompressed"
            ) from error
        if content is None or _checksum(content) != self._checksums[frame_index]:
            raise CorruptShardError(
                f"Frame {frame_index} does not match its size or checksum"
            )
        return np.frombuffer(content, self._dtype)

    def _fetch(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise CorruptShardError("The shard is too short for its seek table")
        return self._file.read_at(int(stop - start), int(start))
