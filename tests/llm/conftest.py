"""Corpus and tokenizer fixtures for the corpus operator tests."""

from collections.abc import Callable

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stowcast.llm.tables import load_default_tokenizer
from stowcast.llm.tokenizing import TokenizerFile

# Disable the deadline because a test's first example also has to build the Unicode tables.
settings.register_profile("corpus", deadline=None, derandomize=True)
settings.load_profile("corpus")

# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "content",
    "score",
    "label",
    "weight",
    "fingerprint",
    "salt",
    "_salt",
    "row",
)
CONFLICTING_COLUMNS += (
    "token_ids",
    "keep_id",
    "kept",
    "start",
    "leaks",
    "spans",
    "votes",
    "word",
    "a.b",
)


@pytest.fixture(scope="session")
def documents(table) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition ``(doc_id, text)`` DataFrames with extra columns."""

    def create_documents(rows, extra_columns_ddl: str = "") -> DataFrame:
        docs_df = table(
            f"doc_id long, text string{extra_columns_ddl}", rows
        ).repartition(3)
        return docs_df.select(
            "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
        )

    return create_documents


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    return load_default_tokenizer()


@pytest.fixture(scope="session")
def library(tokenizer) -> Tokenizer:
    return Tokenizer.from_str(tokenizer.definition)


@pytest.fixture(scope="session")
def library_ids(library) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text with the tokenizers library."""
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
