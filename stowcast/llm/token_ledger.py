"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

All measures are additive, so applying a batch of changes takes one aggregation over that batch and
the current totals; the corpus is never rescanned.
"""

import hashlib
import json
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowcast.errors import InvalidDataError
from stowcast.llm.tasks import map_text, sanitize_text
from stowcast.llm.tokenizing import TokenizerFile
from stowcast.sources import files
from stowcast.sources.tables import create_local_table, read_table, write_and_reload

KEY_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("documents", "tokens", "bytes")
_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in KEY_COLUMNS),
        *(f"{name} long" for name in MEASURE_COLUMNS),
    ]
)


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return per-row counts: ``doc_id``, the ``KEY_COLUMNS`` and the ``MEASURE_COLUMNS``.

    ``docs`` must also have ``source`` and ``lang``, where null is a valid key value. Texts are not
    truncated. A null or empty text is a document with zero tokens, and duplicate rows each count.
    """
    token_count = map_text(
        lambda texts: pa.array(np.diff(tokenizer.encode(texts)[1])), "long"
    )
    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer_version"),
        F.lit(1).cast("long").alias("documents"),
        token_count.alias("tokens"),
        F.octet_length(sanitize_text()).cast("long").alias("bytes"),
    )


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measures = [
        (sign * F.zeroifnull(name).cast("long")).alias(name) for name in MEASURE_COLUMNS
    ]
    return counts.select(*(F.col(key).cast("string") for key in KEY_COLUMNS), *measures)


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that insert documents with these counts. Null measures are treated as zero."""
    return _signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that delete documents, given the counts they were inserted with."""
    return _signed_deltas(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace documents' counts. Key columns may change as well."""
    return build_delete_deltas(old_counts).unionByName(build_insert_deltas(new_counts))


def rollup(totals: DataFrame) -> DataFrame:
    """Sum totals per tokenizer version at each ``level``: source and lang, each alone, and all."""
    levels = F.array(*map(F.lit, ("source_lang", "source", "lang", "all")))
    level = levels[(2 * F.grouping("source") + F.grouping("lang")).cast("int")]
    grouping_sets = [("source", "lang"), ("source",), ("lang",), ()]
    return totals.groupingSets(
        [[*keys, "tokenizer_version"] for keys in grouping_sets], *KEY_COLUMNS
    ).agg(level.alias("level"), *(F.sum(name).alias(name) for name in MEASURE_COLUMNS))


@dataclass(frozen=True)
class TokenLedger:
    """Token totals in a shared directory, supporting a single writer and concurrent readers.

    A commit writes a new snapshot of the totals and then replaces ``head.json``, which records the
    snapshot's path and batch id. Commits are therefore atomic, even if interrupted. Each earlier
    batch has a commit marker in ``receipts/``, which is looked up by name and never listed.
    """

    spark: SparkSession
    folder: str

    def totals(self) -> DataFrame:
        """Return the keys and measures as of the last commit. Emptied groups are omitted."""
        head = self._head()
        if head is None:
            return create_local_table(self.spark, [], _TOTALS_SCHEMA)
        return read_table(self.spark, f"{self.folder}/{head['totals']}", _TOTALS_SCHEMA)

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch idempotently, returning False if ``batch_id`` was already committed.

        Compatible with ``foreachBatch``. Empty batches are recorded too. A batch that subtracts
        more than a group contains raises an error and leaves the totals unchanged.
        """
        batch_id, head = str(batch_id), self._head()
        if head is not None:
            files.write_json(self.spark, self._receipt(head["batch_id"]), head)
        if files.exists(self.spark, self._receipt(batch_id)):
            return False

        combined = self.totals().unionByName(build_insert_deltas(deltas))
        new_totals = combined.groupBy(*KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
        )
        nonzero_totals = new_totals.filter(
            reduce(or_, (F.col(name) != 0 for name in MEASURE_COLUMNS))
        )
        snapshot_path = f"totals/{uuid.uuid4().hex}"
        snapshot = write_and_reload(nonzero_totals, f"{self.folder}/{snapshot_path}")
        invalid_totals = snapshot.filter(
            (F.least(*MEASURE_COLUMNS) < 0) | (F.col("documents") == 0)
        )
        if (group := invalid_totals.orderBy(*KEY_COLUMNS).first()) is not None:
            raise InvalidDataError(
                f"Batch {batch_id} leaves impossible totals: {group.asDict()}"
            )
        files.write_json(
            self.spark, self._head_path, {"batch_id": batch_id, "totals": snapshot_path}
        )
        return True

    @property
    def _head_path(self) -> str:
        return f"{self.folder}/head.json"

    def _head(self) -> dict | None:
        text = files.read_text(self.spark, self._head_path)
        return None if text is None else json.loads(text)

    def _receipt(self, batch_id: str) -> str:
        return f"{self.folder}/receipts/{hashlib.sha256(batch_id.encode()).hexdigest()}.json"
