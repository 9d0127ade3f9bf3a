"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored with naive Bayes on
character n-grams. Viterbi decoding then finds the best language sequence for each text. Language
switches are penalised, so a foreign sentence starts a new span but a single loanword does not.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowcast.errors import InvalidDataError
from stowcast.llm.chains import has_predecessor, viterbi
from stowcast.llm.ragged import (
    row_ids_to_offsets,
    offsets_to_row_ids,
    row_sums,
    to_list_array,
    to_struct_array,
)
from stowcast.llm.tasks import (
    BATCH_BYTES,
    batch_slices,
    map_text,
    prepare_workers,
    sanitize_text,
)
from stowcast.llm.words import SPACE, Folded, Words, build_char_class_table

UNDETERMINED = "und"

# Recognised Unicode scripts. Letters from all other scripts share one additional script code.
SCRIPTS = (
    *(
        "Latin",
        "Greek",
        "Cyrillic",
        "Armenian",
        "Hebrew",
        "Arabic",
        "Thaana",
        "Devanagari",
    ),
    *(
        "Bengali",
        "Gurmukhi",
        "Gujarati",
        "Oriya",
        "Tamil",
        "Telugu",
        "Kannada",
        "Malayalam",
    ),
    *(
        "Sinhala",
        "Thai",
        "Lao",
        "Tibetan",
        "Myanmar",
        "Georgian",
        "Hangul",
        "Ethiopic",
        "Khmer",
    ),
    *("Mongolian", "Hiragana", "Katakana", "Han"),
)
_NO_LETTER = 0
_NUM_SCRIPT_CODES = len(SCRIPTS) + 2

# A model stores one score per language and n-gram bucket, so this caps its size at 128 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 18
_NUM_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_ORDER = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Size of the per-task LRU cache used to pre-aggregate counts by language.
_LANGUAGES_PER_TASK = 16

# Scores are stored as integers in units of 0.01 nats to keep sums and ties exact.
_SCORE_SCALE = 100
_UNSEEN_SHARE = 0.01

_SPAN_SCHEMA = "struct<lang string, start long, stop long>"
_RESULT_SCHEMA = f"struct<lang string, score double, spans array<{_SPAN_SCHEMA}>>"


@cache
def _script_code_table() -> np.ndarray:
    """Return a lookup table from code point to script code, with zero for non-letters."""
    scripts = build_char_class_table(
        *(rf"\p{{Script={name}}}" for name in SCRIPTS), r"\p{L}"
    )
    return scripts * build_char_class_table(r"\p{L}")


def _get_scripts_and_letter_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's script and letter count.

    Latin has the lowest precedence in mixed-script words.
    """
    scripts = _script_code_table().take(words.spellings)
    letter_counts = row_sums(scripts != _NO_LETTER, words.spelling_bounds)
    return np.maximum.reduceat(scripts, words.spelling_bounds[:-1]), letter_counts


def _ngram_buckets(words: Words) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram ending at each symbol.

    Only distinct words are hashed. An n-gram may include the spaces around its word; n-grams that
    extend beyond them map to bucket zero.
    """
    hashes = symbols = words.spellings
    within_word = np.ones(len(symbols), bool)
    for order in range(_MAX_NGRAM_ORDER):
        if order:
            hashes = (hashes ^ hashes >> 15) + np.roll(symbols, order)
        hashes = hashes * _HASH_MULTIPLIER
        yield (hashes >> (32 - _BUCKET_BITS)) * within_word
        if order:
            within_word &= np.roll(symbols, order) != SPACE


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model returned by :func:`fit_language_model`."""

    languages: tuple[str, ...]
    """Languages in descending order of training word count, which is also the tie-break order."""
    ngram_scores: np.ndarray
    """N-gram log likelihoods, indexed by language and hash bucket."""
    writes: np.ndarray
    """Whether a language uses a script, indexed by language and script code."""

    def word_scores(
        self, words: Words, scripts: np.ndarray, score_floor: int
    ) -> np.ndarray:
        """Return scores by language and distinct word, relative to each word's best score.

        Scores are clipped at ``score_floor``, which is also assigned to non-candidate languages.
        The last row represents ``UNDETERMINED``, the only candidate for a script that no language
        uses. Words without letters score zero for every language.
        """
        is_candidate = np.vstack([self.writes, ~self.writes.any(axis=0)])[:, scripts]
        scores = np.zeros(is_candidate.shape, np.int64)
        buckets_by_order = list(_ngram_buckets(words))
        for lang_id in np.flatnonzero(is_candidate[:-1].any(axis=1)):
            symbol_scores = sum(
                self.ngram_scores[lang_id].take(buckets) for buckets in buckets_by_order
            )
            scores[lang_id] = row_sums(symbol_scores, words.spelling_bounds)
        scores[~is_candidate] = -(2**62)
        relative_scores = np.maximum(scores - scores.max(axis=0), score_floor)
        return (relative_scores * (scripts != _NO_LETTER)).astype(np.int32)


def _feature_counts(texts: pa.Array) -> np.ndarray:
    """Return the n-gram count per bucket, concatenated with the word count per script."""
    words = Words.of(Folded.of(texts))
    word_counts = np.bincount(words.codes, minlength=words.distinct_count)
    weights = np.repeat(word_counts, np.diff(words.spelling_bounds))
    ngram_counts = sum(
        np.bincount(buckets, weights, _NUM_BUCKETS) for buckets in _ngram_buckets(words)
    )
    script_counts = np.bincount(
        _get_scripts_and_letter_counts(words)[0], word_counts, _NUM_SCRIPT_CODES
    )
    return np.append(ngram_counts, script_counts).astype(np.int64)


def _count_features_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}

    def flush_counts(lang_id: int) -> pa.RecordBatch:
        counts = totals.pop(lang_id)
        feature_ids = np.flatnonzero(counts)
        return pa.record_batch(
            {"cell": lang_id * len(counts) + feature_ids, "n": counts[feature_ids]}
        )

    for batch in batches:
        lang_ids = batch["language"].to_numpy()
        for lang_id in np.unique(lang_ids).tolist():
            texts = batch["text"].filter(lang_ids == lang_id)
            counts = (_feature_counts(texts[rows]) for rows in batch_slices(texts))
            totals[lang_id] = sum(counts, totals.pop(lang_id, 0))
            if len(totals) > _LANGUAGES_PER_TASK:
                yield flush_counts(next(iter(totals)))
    yield from map(flush_counts, list(totals))


def fit_language_model(
    training_df: DataFrame, min_script_share: float = 0.02
) -> LanguageModel:
    """Fit a model from n-gram and script counts over the full ``text`` of rows with a ``lang``.

    A language is associated with each script that accounts for at least ``min_script_share`` of
    its words. Languages whose texts contain no letters are dropped, so the model may be empty.
    """
    labelled_df = training_df.filter(F.col("lang").isNotNull())
    languages_df = labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1)
    lang_names = sorted(row.lang for row in languages_df.collect())
    if len(lang_names) > MAX_LANGUAGES:
        raise InvalidDataError(
            f"The column lang holds more than {MAX_LANGUAGES} languages"
        )

    counts = np.zeros((len(lang_names), _NUM_BUCKETS + _NUM_SCRIPT_CODES))
    if lang_names:
        prepare_workers()
        lang_id_col = (
            F.array_position(F.array(*map(F.lit, lang_names)), F.col("lang")) - 1
        )
        texts_df = labelled_df.select(
            lang_id_col.alias("language"), sanitize_text().alias("text")
        )
        partial_counts_df = texts_df.mapInArrow(
            _count_features_by_language, "cell long, n long"
        )
        cell_counts = (
            partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    counts[:, [0, _NUM_BUCKETS + _NO_LETTER]] = 0

    word_counts = counts[:, _NUM_BUCKETS:].sum(axis=1)
    ranked_ids = np.argsort(-word_counts, kind="stable")[
        : np.count_nonzero(word_counts)
    ]
    ngram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[ranked_ids], [_NUM_BUCKETS])
    )
    # Each character appears in several n-grams, so divide by the number of orders to compensate.
    scores = (
        np.log(ngram_probs + _UNSEEN_SHARE / _NUM_BUCKETS)
        * _SCORE_SCALE
        / _MAX_NGRAM_ORDER
    )
    languages = tuple(lang_names[lang_id] for lang_id in ranked_ids)
    return LanguageModel(
        languages, np.rint(scores).astype(np.int16), script_shares >= min_script_share
    )


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: int) -> pa.Array:
    folded = Folded.of(texts)
    words = Words.of(folded)
    scripts, letter_counts = _get_scripts_and_letter_counts(words)
    # Switching language for one word and back costs less than the floor, so a floored score never wins.
    scores = model.word_scores(words, scripts, -2 * penalty - 1).take(
        words.codes, axis=1
    )
    labels = viterbi(scores, words.bounds, penalty)
    lang_names = pa.array([*model.languages, UNDETERMINED], pa.string())

    span_starts = np.flatnonzero(
        ~has_predecessor(words.bounds) | (labels != np.roll(labels, 1))
    )
    span_offsets = np.append(span_starts, len(labels))
    row_ids = offsets_to_row_ids(words.bounds)[span_starts]
    span_langs = labels[span_starts]
    span_sizes = row_sums(letter_counts.take(words.codes), span_offsets)
    spans = to_struct_array(
        lang=lang_names.take(span_langs),
        start=folded.offsets(words.symbol_bounds[span_starts], row_ids),
        stop=folded.offsets(words.symbol_bounds[span_offsets[1:]] - 1, row_ids),
    )

    letters_by_lang = np.zeros((len(texts), len(lang_names)), np.int64)
    np.add.at(letters_by_lang, (row_ids, span_langs), span_sizes)
    total_letters = letters_by_lang.sum(axis=1)
    letters_by_lang[:, -1] = 0
    top_lang = np.where(
        total_letters > 0, letters_by_lang.argmax(axis=1), len(lang_names) - 1
    )

    log_likelihoods = row_sums(scores, span_offsets) * (span_langs == top_lang[row_ids])
    log_likelihoods = (
        row_sums(log_likelihoods, row_ids_to_offsets(row_ids, len(texts)))
        / _SCORE_SCALE
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = likelihoods[top_lang, np.arange(len(texts))] / likelihoods.sum(axis=0)
    return to_struct_array(
        lang=lang_names.take(top_lang),
        score=confidence * letters_by_lang.max(axis=1) / np.maximum(total_letters, 1),
        spans=to_list_array(
            spans.filter(span_sizes > 0),
            row_ids_to_offsets(row_ids[span_sizes > 0], len(texts)),
        ),
    )


def _build_language_column(model: LanguageModel, switch_penalty: float) -> Column:
    penalty = max(round(switch_penalty * _SCORE_SCALE), 1)
    batch_bytes = BATCH_BYTES // (1 + len(model.languages) // 8)
    return map_text(
        lambda texts: _identify_batch(texts, model, penalty),
        _RESULT_SCHEMA,
        batch_bytes,
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id, lang, score, spans`` for each row, based only on that row's full text.

    ``spans`` contains ``lang, start, stop`` with offsets in code points; ``switch_penalty`` is in
    nats. ``lang`` is the model language whose spans contain the most letters, with ties going to
    the language more common in training. ``score`` is its share of the letters multiplied by the
    model's confidence in those spans, so text in an unknown script scores zero.

    The result is ``und`` with score zero if the text is null, empty or has no letters, or if the
    model has no languages. Null ids and duplicate rows are preserved.
    """
    result_col = _build_language_column(model, switch_penalty).alias("identified")
    return docs_df.select("doc_id", result_col).select("doc_id", "identified.*")


def filter_by_language_score(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Return rows with a language score of at least ``min_score``, preserving all columns."""
    return docs_df.filter(
        _build_language_column(model, switch_penalty)["score"] >= min_score
    )
