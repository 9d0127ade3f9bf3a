"""Myers' bit-parallel edit distance (1999) between a pattern and the substrings of a text."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def column_distances(
    match_masks: Iterable[Bits], pattern_length: Bits, anchored: bool = False
) -> Iterator[Bits]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``match_masks`` has one bitmask per text symbol, marking where that symbol occurs in the
    pattern. If ``anchored``, the substring must begin at the start of the text. Use Python integers
    for one pattern of any length, or ``uint64`` arrays for many patterns of up to 63 symbols.
    """
    all_ones = (1 << pattern_length) - 1
    last_bit = pattern_length - 1
    v_pos = all_ones
    v_neg = 0
    distance = pattern_length
    for mask in match_masks:
        diag_zero = (((mask & v_pos) + v_pos) ^ v_pos) | mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        h_pos = h_pos << 1 | anchored
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & all_ones
        v_neg = h_pos & diag_zero & all_ones
        yield distance


def _compute_distances(pattern: str, text: str, anchored: bool = False) -> list[int]:
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    return [
        len(pattern),
        *column_distances(map(masks.__getitem__, text), len(pattern), anchored),
    ]


def find_best_match(
    pattern: str, text: str, max_distance: int
) -> tuple[int, int, int] | None:
    """Return ``(distance, start, stop)`` of the closest substring, taking the first on ties.

    Returns ``None`` if no substring is within ``max_distance``.
    """
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    distances_by_end = _compute_distances(pattern, text)
    distance = min(distances_by_end)
    if distance > max_distance:
        return None
    stop = distances_by_end.index(distance)
    window = text[max(stop - len(pattern) - distance, 0) : stop]
    distances_by_length = _compute_distances(pattern[::-1], window[::-1], anchored=True)
    return distance, stop - distances_by_length.index(distance), stop
