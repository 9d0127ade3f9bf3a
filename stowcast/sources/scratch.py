"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stowcast.sources import files
from stowcast.sources.tables import read_with_schema_of, write_and_reload


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on first use.

    It is created under ``spark.checkpoint.dir``. That setting is optional only in local mode,
    where all tasks share the same temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stowcast-"))
    return sc.getCheckpointDir()


def require_shared_path(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` would implicitly resolve to each cluster node's local file system.

    Use an explicit ``file:`` scheme for a directory that is mounted on all nodes.
    """
    on_cluster = not spark.sparkContext.master.startswith("local")
    if (
        on_cluster
        and not path.startswith("file:")
        and files.qualify_path(spark, path)[:5] == "file:"
    ):
        raise ValueError(
            f"{path} is local to each machine; name a shared folder by its URI"
        )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage to avoid recomputing it when it is reused."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def materialize_by_column(table: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, so that reads of wide tables can prune columns."""
    path = new_scratch_path(table.sparkSession, "table")
    # Double columns have too high a cardinality to benefit from dictionary encoding.
    double_columns = [name for name, dtype in table.dtypes if dtype == "double"]
    write_options = {
        f"parquet.enable.dictionary#{name}": False for name in double_columns
    }
    table.write.options(**write_options).parquet(path)
    return read_with_schema_of(table, path)


@contextmanager
def temporary_table(table: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_by_column`, but delete the files on exit. Use for large tables."""
    spark = table.sparkSession
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        yield write_and_reload(table, f"{temp_dir}/table")
