"""Detect benchmark contamination in documents using approximate string matching.

An item may differ from a passage by up to ``k`` edits, its error budget. If the item is split into
``k + 1`` pieces, at least one must occur unchanged, so an exact search for all pieces has no false
negatives. Each hit is verified with Myers' bit-parallel edit distance in two stages (Navarro and
Baeza-Yates, 1999): first its section (a few adjacent pieces, which must contain fewer edits than
pieces), then the whole item.

Both sides are normalized to case-folded words, so case, punctuation and spacing cost no edits.
Documents are never shuffled: the benchmark is broadcast in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowcast.llm.edit_distance import find_best_match, column_distances
from stowcast.llm.ragged import (
    sizes_to_offsets,
    row_ids_to_offsets,
    offsets_to_row_ids,
    row_sums,
    to_list_array,
    to_struct_array,
)
from stowcast.llm.tasks import map_text, sanitize_text
from stowcast.llm.words import (
    SPACE,
    Folded,
    build_char_class_table,
    batch_code_points,
    from_code_points,
)

_SPAN_FIELDS = "distance long, start long, stop long"

# The first verification stage checks this many adjacent pieces, truncated to one machine word.
_PIECES_PER_SECTION = 3
_WORD_BITS = 63
# That stage compares only the low bits of each symbol, which can only add false positives.
_SYMBOL_CLASSES = 64
_MAX_HITS_PER_BATCH = 50_000

_LINE_BREAK, _UNSPACED = 1, 2


@cache
def _boundary_class_table() -> np.ndarray:
    """Return a code point lookup table marking line breaks and scripts written without spaces."""
    return build_char_class_table(
        r"[\n-\r\x85\u2028\u2029]",
        r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]",
    )


@dataclass(frozen=True)
class MatchSettings:
    """Leak detection settings. Lengths refer to case-folded words joined by single spaces."""

    error_rate: float = 0.1
    """Edits allowed per character of an item. The resulting error budget is rounded down."""
    min_item_length: int = 20
    """Shorter items are prone to false positives, so they must match exactly on word boundaries.

    A short single-word item must match a whole line. In scripts without spaces, each character
    counts as a word.
    """
    block_characters: int = 2_000_000
    """Benchmark characters a task holds at once. Larger benchmarks take multiple passes."""

    def __post_init__(self):
        if not 0 <= self.error_rate <= 0.5 or self.min_item_length < 1:
            raise ValueError(
                "error_rate must lie between 0 and 0.5, and min_item_length above 0"
            )


class _PieceIndex:
    """Aho-Corasick index over the pieces of one block of benchmark items."""

    def __init__(self, texts: pa.Array, settings: MatchSettings):
        folded = Folded.of(texts)
        joined = from_code_points(folded.symbols)
        self.items = [
            joined[start:stop].rstrip(" ") for start, stop in pairwise(folded.bounds)
        ]
        self.lengths = np.array([len(item) for item in self.items], np.int64)
        self.budgets = (self.lengths * settings.error_rate + 1e-9).astype(np.int64)
        self.short = self.lengths < settings.min_item_length
        self.budgets[self.short] = 0
        num_unspaced = row_sums(
            _boundary_class_table().take(folded.symbols) == _UNSPACED, folded.bounds
        )
        num_spaces = row_sums(folded.symbols == SPACE, folded.bounds)
        self.single_word = (num_spaces == 1) & (
            (num_unspaced == 0) | (self.lengths == 1)
        )

        pieces, sections = [], []
        for item in np.flatnonzero(self.lengths):
            text, num_pieces = self.items[item], self.budgets[item] + 1
            split_points = (
                np.arange(num_pieces + 1) * len(text) // num_pieces
            ).tolist()
            for first_piece in range(0, num_pieces, _PIECES_PER_SECTION):
                bounds = split_points[
                    first_piece : first_piece + _PIECES_PER_SECTION + 1
                ]
                pieces += [
                    (text[a:b], len(sections), b - bounds[0])
                    for a, b in pairwise(bounds)
                ]
                sections.append(
                    (item, bounds[0], bounds[-1] - bounds[0], len(bounds) - 2)
                )

        pieces.sort()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        piece_counts = []
        for piece, occurrences in groupby(pieces, itemgetter(0)):
            self._automaton.add_word(piece, len(piece_counts))
            piece_counts.append(len(list(occurrences)))
        self._automaton.make_automaton()
        self._use_bounds = sizes_to_offsets(np.array(piece_counts, np.int64))
        self._hits_at_once = max(_MAX_HITS_PER_BATCH // max(piece_counts, default=1), 1)
        self._uses = np.array([piece[1:] for piece in pieces], np.int64).reshape(-1, 2)
        self._sections = np.array(sections, np.int64).reshape(-1, 4)
        self._matches = self._match_masks(folded)

    def _match_masks(self, folded: Folded) -> np.ndarray:
        """Build a bitmask of the positions where each symbol class occurs in each section."""
        items, offsets, lengths, _ = self._sections.T
        masks = np.zeros((len(items), _SYMBOL_CLASSES), np.uint64)
        for position in range(_WORD_BITS):
            active = np.flatnonzero(lengths > position)
            symbols = folded.symbols[
                (folded.bounds[items] + offsets)[active] + position
            ]
            masks[active, symbols % _SYMBOL_CLASSES] |= np.uint64(1 << position)
        return masks

    def candidates(self, text: str, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of ``item, expected start, hit position`` that pass the section check."""
        hits = self._automaton.iter(text) if len(self._uses) else iter(())
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(hits, self._hits_at_once)), int
            )
        ):
            positions, piece_ids = batch.reshape(-1, 2).T
            bounds = sizes_to_offsets(np.diff(self._use_bounds)[piece_ids])
            hit_ids = offsets_to_row_ids(bounds)
            use_ids = (
                np.arange(len(hit_ids))
                + (self._use_bounds[piece_ids] - bounds[:-1])[hit_ids]
            )
            sections, piece_ends = self._uses[use_ids].T
            starts = positions[hit_ids] + 1 - piece_ends
            items, offsets, _, _ = self._sections[sections].T
            candidate_rows = np.column_stack(
                [items, starts - offsets, positions[hit_ids]]
            )
            yield candidate_rows[self._section_is_near(sections, starts, symbols)]

    def _section_is_near(
        self, sections: np.ndarray, starts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return whether each hit's section is within its error budget, vectorized over hits.

        Truncating long sections is safe because a prefix never needs more edits than the whole.
        """
        _, _, lengths, budgets = self._sections[sections].T
        lengths = np.minimum(lengths, _WORD_BITS)
        steps = range((lengths + 2 * budgets).max())
        columns = (symbols.take(starts - budgets + step, mode="clip") for step in steps)
        masks = (
            self._matches[sections, column % _SYMBOL_CLASSES] for column in columns
        )
        return (
            reduce(np.minimum, column_distances(masks, lengths.astype(np.uint64)))
            <= budgets
        )


@dataclass
class _TextBoundaries:
    """Word and line boundaries for a batch of texts. Spans index into the folded symbols."""

    points: np.ndarray
    folded: Folded

    @cached_property
    def _ends_line(self) -> np.ndarray:
        is_line_end = np.zeros(len(self.folded.symbols), bool)
        is_line_end[
            self.folded.places(
                np.flatnonzero(_boundary_class_table().take(self.points) == _LINE_BREAK)
            )
        ] = True
        return is_line_end

    def _between_words(self, positions: np.ndarray) -> np.ndarray:
        adjacent = self.folded.symbols[np.stack([positions - 1, positions])]
        return (
            (adjacent == SPACE) | (_boundary_class_table().take(adjacent) == _UNSPACED)
        ).any(axis=0)

    def enclose(
        self, starts: np.ndarray, stops: np.ndarray, match_line: np.ndarray
    ) -> np.ndarray:
        """Return whether each span lies on word boundaries (line boundaries if ``match_line``)."""
        is_line = self._ends_line[starts - 1] & self._ends_line[stops]
        return np.where(
            match_line,
            is_line,
            self._between_words(starts) & self._between_words(stops),
        )


@dataclass
class _BlockMatcher:
    """Matches one benchmark block against batches of texts. Each task builds its own index."""

    item_ids: pa.Array
    texts: pa.Array
    settings: MatchSettings

    @cached_property
    def _index(self) -> _PieceIndex:
        return _PieceIndex(self.texts, self.settings)

    def _windows(
        self, joined: str, folded: Folded, boundaries: _TextBoundaries
    ) -> list[list[int]]:
        """Return sorted ``text, item, start, stop`` windows around the hits, merging overlaps."""
        windows = [np.empty((0, 4), np.int64)]
        for candidates in self._index.candidates(joined, folded.symbols):
            items, starts, hit_positions = candidates.T
            text_ids = np.searchsorted(folded.bounds, hit_positions, "right") - 1
            stops = starts + self._index.lengths[items]
            budgets = self._index.budgets[items]
            lower = np.maximum(starts - budgets, folded.bounds[text_ids])
            upper = np.minimum(stops + budgets, folded.bounds[text_ids + 1] - 1)
            valid = ~self._index.short[items]
            if not valid.all():
                is_aligned = boundaries.enclose(
                    lower, upper, self._index.single_word[items]
                )
                valid |= is_aligned & (lower == starts)
            windows.append(
                np.unique(
                    np.column_stack([text_ids, items, lower, upper])[valid], axis=0
                )
            )
        merged = []
        for window in np.unique(np.concatenate(windows), axis=0).tolist():
            if merged and merged[-1][:2] == window[:2] and window[2] <= merged[-1][3]:
                merged[-1][3] = max(merged[-1][3], window[3])
            else:
                merged.append(window)
        return merged

    def __call__(self, texts: pa.Array) -> pa.Array:
        code_points, bounds = batch_code_points(texts)
        folded = Folded.of_points(code_points, bounds)
        joined = from_code_points(folded.symbols)
        best = {}
        for text_id, item, start, stop in self._windows(
            joined, folded, _TextBoundaries(code_points, folded)
        ):
            max_distance = (
                best[text_id, item][0] - 1
                if (text_id, item) in best
                else self._index.budgets[item]
            )
            if max_distance >= 0:
                if match := find_best_match(
                    self._index.items[item], joined[start:stop], max_distance
                ):
                    best[text_id, item] = match[0], start + match[1], start + match[2]

        rows = np.array([key + match for key, match in best.items()], np.int64).reshape(
            -1, 5
        )
        text_ids, items, distances, starts, stops = rows.T
        leaks = to_struct_array(
            item_id=self.item_ids.take(items),
            distance=distances,
            start=folded.offsets(starts, text_ids),
            stop=folded.offsets(stops - 1, text_ids) + 1,
        )
        return to_list_array(leaks, row_ids_to_offsets(text_ids, len(texts)))


def _split_benchmark(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[tuple[int, str]]]:
    """Yield distinct items in blocks of bounded size. An empty benchmark yields one empty block."""
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text()).distinct()
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if block and size + len(text) > block_characters:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    yield block


def _build_leak_columns(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing each document's leaks from that block."""
    sc = benchmark.sparkSession.sparkContext
    for block in _split_benchmark(benchmark, settings.block_characters):
        item_ids = pa.array([item_id for item_id, _ in block], pa.int64())
        matcher = _BlockMatcher(
            item_ids, pa.array([text for _, text in block], pa.string()), settings
        )
        yield map_text(
            lambda texts, broadcast_matcher=sc.broadcast(
                matcher
            ): broadcast_matcher.value(texts),
            f"array<struct<item_id long, {_SPAN_FIELDS}>>",
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id, item_id, distance, start, stop`` for each benchmark item in a document.

    The span is the passage with the lowest edit distance (the first on ties), in code points of
    the original text. Texts are searched in full. Null or empty texts and empty tables on either
    side produce no matches. Null ids are preserved. Duplicate items are counted once; duplicate
    documents each produce their own rows.
    """
    leak_columns = _build_leak_columns(benchmark, settings)
    block_dfs = (docs.select("doc_id", leaks.alias("leaks")) for leaks in leak_columns)
    return reduce(DataFrame.unionByName, block_dfs).select("doc_id", F.inline("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a match, preserving all columns."""
    for leaks in _build_leak_columns(benchmark, settings):
        docs = docs.filter(F.size(leaks) == 0)
    return docs
