"""Load the corpus tables in a data directory and the default tokenizer for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from stowcast.llm.tokenizing import TokenizerFile
from stowcast.sources.tables import read_table, spread, table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table by name, using its schema from ``SCHEMAS``."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, repartitioning across all cores if the files have too few splits."""
    return spread(load_table(spark, data_dir, "documents"))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> TokenizerFile:
    """Load the byte-level BPE tokenizer (50,257 ids), by default from ``TOKENIZER_DIR``."""
    return TokenizerFile.read("byte_bpe_50k.json", tokenizer_dir)
