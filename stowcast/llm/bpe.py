"""Byte-level BPE encoding and decoding, with frequent words precompiled into a transducer lexicon.

Token ids match those of the tokenizers library without special tokens added. The lexicon is only
a cache: missing words fall back to exact BPE merging, so every lexicon produces the same ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowcast.llm.merges import Vocabulary
from stowcast.llm.pretokens import Pretokens, fill_nulls
from stowcast.llm.ragged import (
    from_binary_array,
    from_list_array,
    to_binary_array,
    to_list_array,
)
from stowcast.llm.tasks import batch_slices, map_text, prepare_workers, sanitize_text
from stowcast.llm.transducer import Transducer, compile_transducer
from stowcast.sources import files
from stowcast.sources.scratch import materialize_by_column, new_scratch_path

# Together with ``max_words``, this caps the size of the lexicon shipped to every executor.
MAX_LEXICON_WORD_BYTES = 64

# A task aggregates and flushes its buffered word counts once they reach this many rows.
_MAX_PENDING_COUNTS = 600_000


@dataclass(frozen=True)
class Lexicon:
    """A compiled transducer in shared storage, and the vocabulary whose ids it emits."""

    vocabulary: Vocabulary
    path: str


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count pre-tokenized words across the corpus, returning ``word, occurrences``."""
    added_tokens = list(vocabulary.added_ids)

    def sum_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_word = pa.Table.from_batches(counts).group_by("word", use_threads=False)
        sums = by_word.aggregate([("n", "sum")]).select(["word", "n_sum"])
        return sums.rename_columns(["word", "n"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for texts in (batch.column(0) for batch in batches):
            for row_slice in batch_slices(texts):
                words = Pretokens.of(texts[row_slice], added_tokens)
                counts = {"word": words.distinct, "n": np.bincount(words.codes)}
                pending.append(pa.record_batch(counts))
                if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
                    yield from sum_counts(pending)
                    pending = []
        yield from sum_counts(pending) if pending else ()
        pa.default_memory_pool().release_unused()

    prepare_workers()
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "word binary, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("occurrences"))


def select_most_frequent(counts: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` rows of ``counts`` with the highest ``occurrences``.

    Tied words are kept or dropped together, so fewer rows may be returned. A top-k sort would send
    ``max_words`` rows from every partition to a single task; a threshold needs only a histogram.
    """
    histogram = counts.groupBy("occurrences").count().orderBy(F.desc("occurrences"))
    cumulative_words = 0
    for occurrences, num_words in histogram.take(max_words + 1):
        cumulative_words += num_words
        if cumulative_words > max_words:
            return counts.filter(F.col("occurrences") > occurrences)
    return counts


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 65_536
) -> Lexicon:
    """Compile up to ``max_words`` of the most frequent repeated words, plus the added tokens."""
    is_candidate = (F.col("occurrences") > 1) & (
        F.length("word") <= MAX_LEXICON_WORD_BYTES
    )
    candidates = materialize_by_column(
        count_words(docs, vocabulary).filter(is_candidate)
    )
    top_words = (
        select_most_frequent(candidates, max_words).toArrow()["word"].combine_chunks()
    )
    word_ids = dict(zip(top_words.to_pylist(), vocabulary.merge(top_words).to_pylist()))
    word_ids |= {token: [id_] for token, id_ in vocabulary.added_ids.items()}
    spark = docs.sparkSession
    path = f"{new_scratch_path(spark, 'lexicon')}.arrow"
    files.write_bytes(spark, path, compile_transducer(word_ids))
    return Lexicon(vocabulary, path)


def encode(docs: DataFrame, lexicon: Lexicon, packed: bool = False) -> DataFrame:
    """Return ``doc_id, token_ids`` for every row, including duplicate rows and null ids.

    Token ids are an array or, if ``packed`` is set, one binary value of little-endian unsigned
    32-bit integers. Null and empty texts have no tokens, and long texts are never truncated. A
    literal added token in the text, such as ``<|endoftext|>``, is encoded as that token.
    """
    docs.sparkSession.sparkContext.addFile(lexicon.path)
    vocabulary = lexicon.vocabulary
    file_name = lexicon.path.rpartition("/")[2]

    def encode_batch(texts: pa.Array) -> pa.Array:
        words = Pretokens.of(texts, list(vocabulary.added_ids))
        cached_ids = Transducer(SparkFiles.get(file_name)).look_up(words.distinct)
        fallback_ids = vocabulary.merge(words.distinct.filter(cached_ids.is_null()))
        ids, offsets = words.assemble(fill_nulls(cached_ids, fallback_ids))
        return (
            to_binary_array(ids.astype("<u4"), offsets)
            if packed
            else to_list_array(ids, offsets)
        )

    token_ids = map_text(encode_batch, "binary" if packed else "array<int>")
    return docs.select("doc_id", token_ids.alias("token_ids"))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode array or packed token ids from :func:`encode` to text, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    prepare_workers()

    def to_packed(batch: pa.Array) -> pa.Array:
        if not pa.types.is_nested(batch.type):
            return batch.fill_null(b"")
        ids, offsets = from_list_array(batch.fill_null([]), null_value=-1)
        return to_binary_array(ids.astype("<u4"), offsets)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in map(to_packed, batches):
            for row_slice in batch_slices(packed):
                ids, offsets = from_binary_array(packed[row_slice], "<u4")
                token_bytes, token_offsets = vocabulary.spell(ids)
                texts = to_binary_array(token_bytes, token_offsets[offsets]).to_pylist()
                yield pa.array(
                    [text.decode(errors="replace") for text in texts], pa.string()
                )

    return decoded(token_ids)
