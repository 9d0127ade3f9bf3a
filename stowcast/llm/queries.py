"""Predefined ``(spark, data_dir)`` queries that apply each corpus operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowcast.llm import bpe
from stowcast.llm.decontamination import find_leaks
from stowcast.llm.exact_dedup import find_exact_duplicates
from stowcast.llm.language import fit_language_model, identify_languages
from stowcast.llm.merges import Vocabulary
from stowcast.llm.quality import fit_quality_model, score_quality
from stowcast.llm.simhash import find_near_duplicates
from stowcast.llm.tables import load_table, load_documents, load_default_tokenizer
from stowcast.llm.token_files import read_token_files, write_token_files
from stowcast.llm.toxicity import fit_toxicity_model, score_toxicity
from stowcast.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def _is_holdout(num_folds: int, holdout_fold: int) -> Column:
    """Return a column that flags documents in the holdout fold. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return F.coalesce(fold == holdout_fold, F.lit(False)).alias("held_out")


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labels").filter(~_is_holdout(5, 0))


def _threshold_scores(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select("doc_id", _is_holdout(5, 0), "score", predicted)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    docs_df = load_documents(spark, data_dir)
    vocabulary = Vocabulary.parse(load_default_tokenizer().definition)
    return bpe.encode(
        docs_df, bpe.build_lexicon(docs_df, vocabulary), packed=True
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark item matched in a document within its error tolerance, with its span."""
    return find_leaks(
        load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs_df = load_documents(spark, data_dir)
    model = fit_language_model(docs_df.filter(~_is_holdout(3, 1)))
    return identify_languages(docs_df, model).select(
        "doc_id",
        _is_holdout(3, 1),
        F.col("lang").alias("lang_pred"),
        "score",
        F.size("spans").alias("n_spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document to keep."""
    return find_exact_duplicates(load_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs_df = load_documents(spark, data_dir)
    model = fit_toxicity_model(docs_df, _load_training_labels(spark, data_dir))
    return _threshold_scores(score_toxicity(docs_df, model), TOXICITY_THRESHOLD)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write seekable token files and read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        load_table(spark, data_dir, "documents"),
        output_dir,
        load_default_tokenizer(),
        end_id=0,
    )
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group.

    Groups are the connected components of documents linked by a Hamming distance of at most 2.
    """
    groups_df = find_near_duplicates(
        load_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs_df = load_documents(spark, data_dir)
    model = fit_quality_model(docs_df, _load_training_labels(spark, data_dir))
    return _threshold_scores(score_quality(docs_df, model), QUALITY_THRESHOLD)
