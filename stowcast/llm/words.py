"""Batch word tokenization that ignores case, punctuation and whitespace differences."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from stowcast.llm.ragged import sizes_to_offsets, from_binary_array, to_binary_array

SPACE = ord(" ")
NUM_CODE_POINTS = sys.maxunicode + 1


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array of code points to a string."""
    return code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le")


@cache
def every_character() -> str:
    """Return a string of all characters, indexed by code point. Surrogates become U+FFFD."""
    return (
        np.arange(NUM_CODE_POINTS, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )


def build_char_class_table(*char_classes: str) -> np.ndarray:
    """Map each code point to the 1-based index of the first matching regex class, or 0 if none."""
    class_ids = np.zeros(NUM_CODE_POINTS, np.uint8)
    for class_id, pattern in reversed(list(enumerate(char_classes, 1))):
        for match in regex.finditer(f"{pattern}+", every_character()):
            class_ids[match.start() : match.end()] = class_id
    return class_ids


@cache
def _case_folding_table() -> np.ndarray:
    """Map letters, marks and digits to their case-folded form, and other code points to a space."""
    is_word_char = build_char_class_table(r"[\p{L}\p{M}\p{N}]") > 0
    table = np.arange(NUM_CODE_POINTS, dtype="<u4")
    for code_point in np.flatnonzero(build_char_class_table(r"\p{Cased}")):
        folded = chr(code_point).casefold()
        table[code_point] = ord(
            folded if len(folded) == 1 else chr(code_point).lower()[0]
        )
    table[~is_word_char] = SPACE
    return table


def batch_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each terminated by a newline, and the text offsets."""
    code_points = to_code_points("\n".join([*texts.to_pylist(), ""]))
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)


@dataclass(frozen=True)
class Folded:
    """Texts normalized to case-folded words, each followed by a single space."""

    symbols: np.ndarray
    bounds: np.ndarray
    _origins: np.ndarray
    _text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Folded":
        return cls.of_points(*batch_code_points(texts))

    @classmethod
    def of_points(cls, code_points: np.ndarray, offsets: np.ndarray) -> "Folded":
        """Normalize rows of code points. Each row must end with a newline."""
        symbols = _case_folding_table().take(code_points)
        is_word_char = symbols != SPACE
        source_indices = np.flatnonzero(is_word_char | np.roll(is_word_char, 1))
        return cls(
            symbols.take(source_indices),
            np.searchsorted(source_indices, offsets),
            source_indices,
            offsets,
        )

    def offsets(
        self, symbol_indices: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Map indices in ``symbols`` to code point offsets within their original texts."""
        return self._origins[symbol_indices] - self._text_starts[text_indices]

    def places(self, source_indices: np.ndarray) -> np.ndarray:
        """Map code point indices in the original batch to indices in ``symbols``."""
        return np.searchsorted(self._origins, source_indices, "right") - 1


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of normalized texts, so each word is processed once per batch."""

    codes: np.ndarray
    """The dictionary index of each word."""
    bounds: np.ndarray
    """Text offsets into ``codes``."""
    symbol_bounds: np.ndarray
    """Word offsets into ``Folded.symbols``."""
    spellings: np.ndarray
    """The code points of the distinct words, with a single space after each word."""
    spelling_bounds: np.ndarray

    @classmethod
    def of(cls, folded: Folded) -> "Words":
        word_offsets = np.append(0, np.flatnonzero(folded.symbols == SPACE) + 1)
        encoded = to_binary_array(folded.symbols, word_offsets).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, folded.bounds),
            word_offsets,
            *from_binary_array(encoded.dictionary, "<u4"),
        )

    @property
    def distinct_count(self) -> int:
        return len(self.spelling_bounds) - 1

    def distinct(self) -> pa.Array:
        """Return the distinct words as strings, ordered by dictionary index."""
        return pa.array(from_code_points(self.spellings).split(" ")[:-1], pa.string())
