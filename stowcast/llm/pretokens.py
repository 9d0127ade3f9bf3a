r"""Pre-tokenize texts into the words within which byte-level BPE merges are applied.

Uses vectorised array comparisons to reproduce the splits of the standard byte-level regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from stowcast.llm.ragged import from_binary_array, from_list_array, to_binary_array
from stowcast.llm.words import NUM_CODE_POINTS, SPACE, every_character, to_code_points

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_UNICODE_PLANE_SIZE = 2**16


def uses_byte_level_pretokenizer(definition: dict) -> bool:
    """Return whether the tokenizer with this JSON definition splits text like :class:`Pretokens`."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens_supported = not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or token["normalized"]
        for token in definition["added_tokens"]
    )
    return (
        added_tokens_supported
        and definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


@cache
def _char_class_table() -> np.ndarray:
    """Return each code point's character class, using the tokenizers library's Unicode version."""
    char_classes = np.full(NUM_CODE_POINTS, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_BLANK, r"\S+"),
    ):
        filter_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str
        for start in range(0, NUM_CODE_POINTS, _UNICODE_PLANE_SIZE):
            char_classes[
                to_code_points(
                    filter_chars(every_character()[start : start + _UNICODE_PLANE_SIZE])
                )
            ] = char_class
    return char_classes


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte of UTF-8 text belongs to."""
    char_classes = _char_class_table().take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = to_code_points(data[non_ascii].tobytes().decode())
    char_classes[non_ascii] = np.repeat(
        _char_class_table().take(code_points),
        2 + (code_points >= 0x800) + (code_points >= _UNICODE_PLANE_SIZE),
    )
    return char_classes


def _find_added_token_spans(
    raw_bytes: bytes, offsets: np.ndarray, added_tokens: Sequence[bytes]
) -> Iterator[tuple]:
    if any(token in raw_bytes for token in added_tokens):
        longest_match_pattern = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
        )
        for start, stop in pairwise(offsets.tolist()):
            yield from (
                match.span()
                for match in longest_match_pattern.finditer(raw_bytes, start, stop)
            )


def _find_word_offsets(
    data: np.ndarray, offsets: np.ndarray, added_tokens: Sequence[bytes]
) -> np.ndarray:
    raw_bytes = data.tobytes()
    added_token_spans = list(_find_added_token_spans(raw_bytes, offsets, added_tokens))
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = True
    is_hard_boundary[np.array(added_token_spans, np.int64)] = True

    char_classes = _classify_bytes(data)
    is_split = is_hard_boundary.copy()
    is_split[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (data[:-1] != SPACE)
    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_hard_boundary[1:-1]
    )
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_split[last_whitespace] = True
    for start, stop in (
        match.span() for match in _CONTRACTION_PATTERN.finditer(raw_bytes)
    ):
        if is_split[start] and not (
            is_hard_boundary[start + 1] or is_hard_boundary[stop - 1]
        ):
            is_split[start + 1], is_split[stop] = False, True
    for start, stop in added_token_spans:
        is_split[start + 1 : stop] = False
    return np.flatnonzero(is_split)


@dataclass(frozen=True)
class Pretokens:
    """Dictionary-encoded words for a batch of texts."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, added_tokens: Sequence[bytes]) -> "Pretokens":
        """Split texts into words, treating each occurrence of an added token as a separate word."""
        data, offsets = from_binary_array(texts)
        word_offsets = _find_word_offsets(data, offsets, added_tokens)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
        )

    def assemble(self, ids_by_word: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, given the token ids of each distinct word."""
        ids, word_offsets = from_list_array(ids_by_word.take(self.codes))
        return ids, word_offsets[self.bounds]


def fill_nulls(values: pa.Array, replacements: pa.Array) -> pa.Array:
    """Replace the nulls in ``values`` with successive elements of ``replacements``."""
    indices = np.arange(len(values))
    indices[values.is_null().to_numpy(zero_copy_only=False)] = len(values) + np.arange(
        len(replacements)
    )
    return pa.concat_arrays([values, replacements]).take(indices)
