"""Read and write Parquet tables, and typed CSV exports for external consumers."""

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowcast.schema import METADATA_COLUMNS, LOAD_ID, TABLE_SCHEMAS
from stowcast.sources import files

_SUCCESS_MARKER = "_SUCCESS"

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 16 * 2**20

# Spark's CSV defaults trim values and escape with backslashes; these options preserve values exactly.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with exact size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table defined in ``TABLE_SCHEMAS`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_table(
    spark: SparkSession, path: str, schema: str, optional: bool = False
) -> DataFrame:
    """Read a Parquet table with ``schema``. A missing optional table is returned as empty."""
    if optional and not files.exists(spark, path):
        return create_local_table(spark, [], schema)
    struct_type = StructType.fromDDL(schema)
    return spark.read.schema(struct_type).parquet(path).to(struct_type)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame if it has too few splits to use most cores.

    Parsing text costs more than shuffling it, and a gzip file or a single row group is read by
    one task. Large inputs already have more splits than cores and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 4 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def prefer_small_splits(spark: SparkSession) -> None:
    """Set a small input split size, unless the session already has one configured.

    Map-side deduplication holds all distinct rows of a split in memory. Narrow rows expand to
    about 15 times their Parquet size, which makes Spark's default split size too large.
    """
    if spark.conf.get(_MAX_PARTITION_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, _SMALL_SPLIT_BYTES)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker from a completed write."""
    return files.exists(spark, f"{path}/{_SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker if missing; Spark omits it on dynamic partition overwrite."""
    if not is_complete(spark, path):
        files.write_text(spark, f"{path}/{_SUCCESS_MARKER}", "")


def read_partitions(
    spark: SparkSession, path: str, schema: str, column: str, values: Iterable[object]
) -> DataFrame:
    """Read the partitions where ``column`` is in ``values``, without listing files in others."""
    partition_dirs = {f"{column}={value}" for value in values} & set(
        files.list_child_names(spark, path)
    )
    if not partition_dirs:
        return create_local_table(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{name}" for name in partition_dirs)).to(
        StructType.fromDDL(schema)
    )


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's output table without metadata columns. Raise if it is missing or incomplete."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"There is no complete table at {path}")
    return spark.read.parquet(path, mergeSchema=True).drop(*METADATA_COLUMNS)


def _write(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(path)
    mark_complete(df.sparkSession, path)


def _rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files; AQE splits large partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the Parquet table at ``path``."""
    _write(_rebalance(df, partition_by), path, partition_by, "static")


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema of ``df``."""
    return read_table(df.sparkSession, path, df.schema.toNullable().toDDL())


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    write_table(df, path)
    return read_with_schema_of(df, path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _write(_rebalance(df, partition_by), path, partition_by, "dynamic")


def append_load(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), *, first: bool = False
) -> str:
    """Append rows to a table, or overwrite it if ``first`` is true, and return their load ID.

    Each load is written to its own ``LOAD_ID`` partitions. A plain append would share its staging
    directory with a killed writer and commit that writer's orphaned files along with its own.
    """
    load_id = f"load-{uuid.uuid4().hex}"
    load_df = _rebalance(df, partition_by).withColumn(LOAD_ID, F.lit(load_id))
    _write(load_df, path, [*partition_by, LOAD_ID], "static" if first else "dynamic")
    return load_id


def export_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``df`` as UTF-8 CSV files, each with a header."""
    df.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(folder)


def import_csv(
    spark: SparkSession, folder: str, schema: str, optional: bool = False
) -> DataFrame:
    """Read CSV files written by :func:`export_csv`. A missing optional table is returned as empty.

    The read fails if a header does not match the schema or a value has the wrong type.
    """
    if optional and not files.exists(spark, folder):
        return create_local_table(spark, [], schema)
    # Unquoted empty fields are always null; an unused nullValue keeps a quoted "" as an empty string.
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": "\0",
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_WRITE_OPTIONS, **strict_options)
        .csv(folder)
    )
