"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last only filter rows and preserve any extra columns. Empty input gives empty output.
Rows with a null id, language or source are filtered on their text like any other row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowcast.llm import bpe
from stowcast.llm.decontamination import drop_contaminated
from stowcast.llm.exact_dedup import drop_exact_duplicates
from stowcast.llm.language import fit_language_model, filter_by_language_score
from stowcast.llm.merges import Vocabulary
from stowcast.llm.simhash import drop_near_duplicates
from stowcast.llm.tables import load_table, load_default_tokenizer
from stowcast.sources.scratch import new_scratch_path
from stowcast.sources.tables import spread, write_and_reload, table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mainly in a language learned from the ``lang`` labels.

    Null texts, empty texts and texts without letters are dropped. If no row has a language
    label, all rows are dropped.
    """
    docs = spread(docs)
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id."""
    return drop_exact_duplicates(spread(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per SimHash cluster (3-word shingles, Hamming distance up to 2)."""
    return drop_near_duplicates(spread(docs), shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(spread(docs), load_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids``, untruncated. Null and empty texts have no tokens."""
    docs = spread(docs)
    lexicon = bpe.build_lexicon(
        docs, Vocabulary.parse(load_default_tokenizer().definition)
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return bpe.encode(docs, lexicon).select("doc_id", n_tokens, "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each as Parquet to shared storage."""
    scratch_dir = new_scratch_path(spark, "corpus-pipeline")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(
            stage(spark, docs, sf_dir), table_path(scratch_dir, name)
        )
    return docs
