"""Run vectorized text functions inside Spark tasks, in size-bounded batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stowcast.llm.ragged import sizes_to_offsets
from stowcast.workers import distribute_package

# Vectorized kernels need tens of bytes of memory per byte of text in a batch.
BATCH_BYTES = 3 * 2**20
BATCH_ROWS = 4096

# Spark's default Arrow batch limit suits short rows. With full documents, the JVM and the Python
# worker would each hold several 64 MB off-heap buffers.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 * 2**20


def prepare_workers() -> None:
    """Make stowcast importable on all executors and lower the Arrow batch size limit.

    A limit that is already configured on the session is left unchanged.
    """
    spark = SparkSession.active()
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)
    distribute_package(spark)


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``; an oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def map_text(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``kernel`` to batches of the ``text`` column as an Arrow UDF, one value per row."""
    prepare_workers()

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in batch_slices(texts, max_bytes):
                yield kernel(texts[row_slice])

    # Mark the UDF nondeterministic, or the optimizer would copy it into filters and run it twice.
    return apply_kernel.asNondeterministic()(sanitize_text())
