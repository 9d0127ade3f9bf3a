"""Byte-level BPE vocabulary for exactly encoding words to token ids and decoding ids to bytes."""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from stowcast.llm.pretokens import uses_byte_level_pretokenizer
from stowcast.llm.ragged import sizes_to_offsets, from_binary_array, to_list_array

# Byte-level vocabularies map these bytes to themselves and all others to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CODE_POINT_TO_BYTE = {
    0x100 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

# Maximum word length in bytes for the vectorised merge, which is quadratic in word length.
_SHORT_WORD_LENGTH = 64
_MERGED_MARKER = -1


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and ranked merges of a byte-level BPE tokenizer."""

    spellings: pa.Array
    """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
    added_ids: dict[bytes, int]
    _byte_ids: np.ndarray
    _pairs: np.ndarray
    _pair_ranks: np.ndarray
    _merged_ids: np.ndarray

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse a ``tokenizer.json``, raising ``ValueError`` unless it is plain byte-level BPE."""
        definition = json.loads(tokenizer_json)
        model = definition["model"]
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, _UNSUPPORTED_OPTIONS)
        )
        if not (is_plain_bpe and uses_byte_level_pretokenizer(definition)):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")

        vocab = model["vocab"]
        bytes_to_id = {
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"): id_
            for token, id_ in vocab.items()
        }
        added_ids = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        id_to_bytes = {
            id_: token for token, id_ in [*bytes_to_id.items(), *added_ids.items()]
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pair_keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        return cls(
            pa.array(
                [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
            ),
            added_ids,
            np.array([bytes_to_id[bytes([byte])] for byte in range(0x100)], np.int64),
            np.sort(pair_keys),
            np.argsort(pair_keys),
            np.array([vocab[left + right] for left, right in merges], np.int64),
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids.

        Repeatedly merges the lowest-rank pair, leftmost first on ties, until no merge applies.
        """
        data, offsets = from_binary_array(words)
        ids = self._byte_ids[data]
        sizes = np.diff(offsets)
        is_short = sizes <= _SHORT_WORD_LENGTH
        in_short_word = np.repeat(is_short, sizes)
        ids[in_short_word] = self._merge_in_lockstep(
            ids[in_short_word], sizes[is_short]
        )
        for word_index in np.flatnonzero(~is_short):
            span = slice(offsets[word_index], offsets[word_index + 1])
            ids[span] = self._merge_by_heap(ids[span].tolist())
        token_indices = np.flatnonzero(ids != _MERGED_MARKER)
        return to_list_array(
            ids[token_indices].astype(np.int32), np.searchsorted(token_indices, offsets)
        )

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode ids to a flat byte array and per-token offsets. Unknown ids produce no bytes."""
        unknown_index = len(self.spellings) - 1
        return from_binary_array(
            self.spellings.take(np.minimum(ids.astype(np.uint32), unknown_index))
        )

    def _ranks(
        self, left: np.ndarray, right: np.ndarray, crosses_boundary: np.ndarray
    ) -> np.ndarray:
        """Look up merge ranks. Pairs that cross a word boundary or have no merge rule rank last."""
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs[:-1], pair_keys)
        can_merge = (self._pairs[indices] == pair_keys) & ~crosses_boundary
        return np.where(can_merge, self._pair_ranks[indices], len(self._pairs))

    def _merge_in_lockstep(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Run vectorised BPE, applying one merge to every unfinished word per iteration."""
        result = np.full(len(ids), _MERGED_MARKER)
        source_indices = np.arange(len(ids))
        is_last = np.zeros(len(ids), bool)
        is_last[sizes_to_offsets(sizes)[1:] - 1] = True
        ranks = self._ranks(ids, np.roll(ids, -1), is_last)
        while len(ids):
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), sizes_to_offsets(sizes)[:-1]
            )
            has_merge = best_pairs >> 32 < len(self._pairs)
            is_active = np.repeat(has_merge, sizes)
            result[source_indices[~is_active]] = ids[~is_active]

            pos = best_pairs[has_merge] & 0xFFFFFFFF
            ids[pos], is_last[pos] = self._merged_ids[ranks[pos]], is_last[pos + 1]
            ranks[pos] = self._ranks(
                ids[pos], ids.take(pos + 2, mode="clip"), is_last[pos]
            )
            ranks[pos - 1] = self._ranks(ids[pos - 1], ids[pos], is_last[pos - 1])
            is_active[pos + 1] = False
            active = np.flatnonzero(is_active)
            ids = ids[active]
            ranks = ranks[active]
            is_last = is_last[active]
            source_indices = source_indices[active]
            sizes = sizes[has_merge] - 1
        return result

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Run BPE on a single word of any length in O(n log n) time using a min-heap."""
        length, heap = len(ids), []
        next_pos = list(range(1, length + 1))
        previous_pos = list(range(-1, length))

        def get_rank(pos: int) -> int | None:
            has_pair = (
                pos >= 0 and ids[pos] != _MERGED_MARKER and next_pos[pos] < length
            )
            return (
                self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])
                if has_pair
                else None
            )

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(length):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = (
                    int(self._merged_ids[rank]),
                    _MERGED_MARKER,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                previous_pos[next_pos[pos]] = pos
                push_candidate(previous_pos[pos])
                push_candidate(pos)
        return ids
