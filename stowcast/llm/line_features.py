"""Language-independent numeric features for each line of a text."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from stowcast.llm.ragged import (
    sizes_to_offsets,
    row_ids_to_offsets,
    offsets_to_row_ids,
    row_sums,
    to_binary_array,
)
from stowcast.llm.words import Folded, Words, build_char_class_table, batch_code_points

# Characters that match none of these classes are treated as symbols.
_CHAR_CLASS_PATTERNS = {
    "upper": r"[\p{Lu}\p{Lt}]",
    "lower": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
    "blank": r"\s",
    "exclamation": "[!！¡]",
    "stop": r"\p{Sentence_Terminal}",
    "pause": r"[\p{Terminal_Punctuation}\p{Quotation_Mark}\p{Pd}()]",
}
_SYMBOL, _UPPER, _LOWER, _DIGIT, _BLANK, _EXCLAMATION, _STOP, _PAUSE = range(
    len(_CHAR_CLASS_PATTERNS) + 1
)

FEATURES = (
    *("symbols", "capitals", "digits", "blanks", "exclamations", "stops", "pauses"),
    *("length", "share_of_text", "starts_with_capital", "ends_with_stop"),
    *("short_words", "long_words", "stutters", "repeated_word_pairs", "repeated_line"),
)

# Additive smoothing: ratios are computed as if each line had this many extra ordinary characters
# or words, so very short lines do not produce extreme values.
_SMOOTHING_CHARS = 10
_SMOOTHING_WORDS = 4
_SHORT_WORD_PRIOR = 0.4


@cache
def _char_class_table() -> np.ndarray:
    return build_char_class_table(*_CHAR_CLASS_PATTERNS.values())


def _mark_duplicates(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose composite key also occurs at an earlier position."""
    composite_key = np.zeros(len(keys[0]), np.int64)
    for key in keys:
        composite_key = composite_key * (int(key.max(initial=0)) + 1) + key
    # Dictionary codes are assigned in first-occurrence order, so a new key exceeds the running max.
    codes = pa.array(composite_key).dictionary_encode().indices.to_numpy()
    return codes <= np.append(-1, np.maximum.accumulate(codes))[:-1]


@dataclass(frozen=True)
class Lines:
    """Features and positions of the non-blank lines in a batch of texts."""

    features: np.ndarray
    """Feature matrix with one row per line and one column per name in ``FEATURES``."""
    lengths: np.ndarray
    starts: np.ndarray
    """Start offset of each line within its text, in code points."""
    bounds: np.ndarray
    """Offsets that group the lines by text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        code_points, text_offsets = batch_code_points(texts)
        char_classes = _char_class_table().take(code_points)
        line_offsets = np.append(0, np.flatnonzero(code_points == ord("\n")) + 1)
        visible_indices = np.flatnonzero(char_classes != _BLANK)
        visible_offsets = np.searchsorted(visible_indices, line_offsets)
        non_blank = np.flatnonzero(np.diff(visible_offsets))

        lengths = np.diff(line_offsets)[non_blank] - 1
        row_ids = np.searchsorted(text_offsets, line_offsets[non_blank], "right") - 1
        offsets = row_ids_to_offsets(row_ids, len(texts))
        first_class = char_classes[visible_indices[visible_offsets[non_blank]]]
        last_class = char_classes[visible_indices[visible_offsets[non_blank + 1] - 1]]

        def char_ratio(char_class: int) -> np.ndarray:
            counts = np.diff(
                np.searchsorted(
                    np.flatnonzero(char_classes == char_class), line_offsets
                )
            )[non_blank]
            return (counts - (char_class == _BLANK)) / (lengths + _SMOOTHING_CHARS)

        folded = Folded.of_points(code_points, line_offsets)
        words = Words.of(folded)
        word_counts = np.diff(words.bounds)[non_blank]
        word_lengths = np.diff(words.symbol_bounds) - 1
        word_row_ids = np.repeat(row_ids, word_counts)
        previous_codes = _previous_word_codes(words.codes, word_row_ids)
        line_codes = (
            to_binary_array(folded.symbols, folded.bounds).dictionary_encode().indices
        )

        def word_ratio(values: np.ndarray) -> np.ndarray:
            return row_sums(values, sizes_to_offsets(word_counts)) / (
                word_counts + _SMOOTHING_WORDS
            )

        columns = [
            *map(
                char_ratio,
                (_SYMBOL, _UPPER, _DIGIT, _BLANK, _EXCLAMATION, _STOP, _PAUSE),
            ),
            np.log1p(lengths),
            lengths / row_sums(lengths, offsets)[row_ids],
            first_class == _UPPER,
            last_class == _STOP,
            word_ratio((word_lengths <= 3) - _SHORT_WORD_PRIOR),
            word_ratio(word_lengths >= 20),
            word_ratio(previous_codes == words.codes + 1),
            word_ratio(_mark_duplicates(word_row_ids, words.codes, previous_codes)),
            _mark_duplicates(row_ids, line_codes.to_numpy()[non_blank]),
        ]
        return cls(
            np.column_stack(columns),
            lengths,
            line_offsets[non_blank] - text_offsets[row_ids],
            offsets,
        )


def _previous_word_codes(codes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return the previous word's code plus one for each word, or zero at the start of a text."""
    return (np.roll(codes, 1) + 1) * (np.diff(row_ids, prepend=-1) == 0)


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, their presence flags and an intercept column."""
    row_ids = offsets_to_row_ids(offsets)
    has_previous = (np.diff(row_ids, prepend=-1) == 0)[:, None]
    has_next = (np.diff(row_ids, append=-1) == 0)[:, None]
    previous_features = np.roll(features, 1, axis=0) * has_previous
    next_features = np.roll(features, -1, axis=0) * has_next
    return np.hstack(
        [
            features,
            previous_features,
            next_features,
            has_previous,
            has_next,
            np.ones_like(has_next),
        ]
    )
