"""Extract terms (case-folded words and word stems) and select those that predict a label.

A stem ends in an asterisk: ``idiot*`` matches every longer word that starts with "idiot".
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowcast.llm.ragged import (
    from_list_array,
    row_ids_to_offsets,
    offsets_to_row_ids,
    to_list_array,
)
from stowcast.llm.tasks import map_text
from stowcast.llm.words import Folded, Words

STEM_LENGTHS = range(3, 9)


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words, then one array of stems per length, with null where a word is too short."""
    word_lengths = pc.utf8_length(words)
    stems = (
        (
            length,
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            ),
        )
        for length in STEM_LENGTHS
    )
    return [
        words,
        *(pc.if_else(pc.greater(word_lengths, n), stem, None) for n, stem in stems),
    ]


def _distinct_term_ids(
    words: Words, ids_by_form: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct term ids, given each distinct word's ids (-1 if none)."""
    positions = np.flatnonzero((np.max(ids_by_form, axis=0) >= 0).take(words.codes))
    row_ids = np.searchsorted(words.bounds, positions, "right") - 1
    codes = words.codes[positions]
    matches = [(row_ids << 32 | ids[codes])[ids[codes] >= 0] for ids in ids_by_form]
    pairs = np.sort(np.concatenate(matches))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs & 0xFFFFFFFF, row_ids_to_offsets(pairs >> 32, len(words.bounds) - 1)


def find_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``terms`` found in each text, and each text's offsets into them."""
    words = Words.of(Folded.of(texts))
    ids_by_form = (
        pc.index_in(form, terms) for form in _words_and_stems(words.distinct())
    )
    return _distinct_term_ids(
        words, [ids.fill_null(-1).to_numpy() for ids in ids_by_form]
    )


def _extract_all_terms(texts: pa.Array) -> pa.Array:
    words = Words.of(Folded.of(texts))
    forms = _words_and_stems(words.distinct())
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_ids, offsets = _distinct_term_ids(
        words, np.split(terms.indices.fill_null(-1).to_numpy(), len(forms))
    )
    return to_list_array(terms.dictionary.take(term_ids), offsets)


def find_discriminative_terms(
    sample: DataFrame, min_precision: float = 0.5
) -> list[str]:
    """Return the terms that predict ``label`` 1 in a ``text, label, weight`` sample, best first."""
    terms = map_text(_extract_all_terms, "array<string>", max_bytes=2**19).alias(
        "terms"
    )
    doc_terms = sample.select("label", "weight", terms).withColumn(
        "term", F.explode("terms")
    )
    is_positive = F.col("label") == 1
    term_stats = doc_terms.groupBy("term").agg(
        F.count_if(is_positive).alias("support"),
        F.round(F.sum(F.when(is_positive, F.col("weight"))) / F.sum("weight"), 6).alias(
            "precision"
        ),
    )
    candidates = term_stats.filter(
        (F.col("support") > 1) & (F.col("precision") >= min_precision)
    )
    score = F.log1p("support") * F.col("precision") ** 4
    scored = candidates.select(
        "term", score.alias("merit"), F.length("term").alias("length")
    ).toArrow()
    sort_keys = [
        ("merit", "descending"),
        ("length", "descending"),
        ("term", "ascending"),
    ]
    return scored.sort_by(sort_keys)["term"].to_pylist()


@dataclass(frozen=True)
class CoverSettings:
    """Scoring parameters for :func:`select_covering_terms`."""

    min_gain: float = 2.5
    """Minimum total weight of the positive documents a term matches, net of false positive cost."""
    false_alarm_cost: float = 0.5
    fading: float = 0.5
    """Decay factor applied to a document's weight each time a selected term covers it."""


def select_covering_terms(
    sample: DataFrame, candidates: list[str], settings: CoverSettings = CoverSettings()
) -> list[str]:
    """Greedily select terms that cover the positive documents, best first (weighted covering).

    A document's weight decays each time it is covered. This avoids selecting all of the many benign
    words in a document and its duplicates, each of which looks predictive in isolation.
    """
    terms = pa.array(candidates, pa.string())
    matched_terms = map_text(
        lambda texts: to_list_array(*find_terms(texts, terms)), "array<long>"
    ).alias("held")
    matches = (
        sample.select("doc_id", "label", matched_terms).toArrow().sort_by("doc_id")
    )
    term_ids, offsets = from_list_array(matches["held"].combine_chunks())
    row_ids = offsets_to_row_ids(offsets)
    is_positive = matches["label"].to_numpy() == 1

    weights = is_positive.astype(float)
    doc_gains = np.where(is_positive, 1, -settings.false_alarm_cost)
    gains = np.bincount(term_ids, doc_gains[row_ids], len(terms))
    term_order = np.argsort(term_ids, kind="stable")
    inverted_index = to_list_array(
        row_ids[term_order], row_ids_to_offsets(term_ids[term_order], len(terms))
    )
    selected = []
    while gains.max(initial=0) >= settings.min_gain:
        best = int(gains.argmax())
        selected.append(candidates[best])
        covered = inverted_index[best].values.to_numpy()
        affected_terms, affected_offsets = from_list_array(
            to_list_array(term_ids, offsets).take(covered)
        )
        lost_weights = np.repeat(
            weights[covered] * (1 - settings.fading), np.diff(affected_offsets)
        )
        gains -= np.bincount(affected_terms, lost_weights, len(terms))
        weights[covered] *= settings.fading
        gains[best] = -np.inf
    return selected
