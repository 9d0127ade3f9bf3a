"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI without a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a percent-encoded URI that PyArrow can open inside a task."""
    return quote(qualify_path(spark, path), safe="/:@")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Return sorted names of direct children matching ``glob``; empty if ``folder`` is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(glob)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def get_file_sizes(spark: SparkSession, path: str, glob: str = "*") -> dict[str, int]:
    """Return sizes in bytes by name, for the file at ``path`` or matching files directly in it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path):
        return {hadoop_path.getName(): fs.getFileStatus(hadoop_path).getLen()}
    if not fs.exists(hadoop_path):
        return {}
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(glob)
    file_statuses = (
        status for status in fs.listStatus(hadoop_path, glob_filter) if status.isFile()
    )
    return {status.getPath().getName(): status.getLen() for status in file_statuses}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file atomically."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so that readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context = file_context_cls.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(hadoop_path), rename_options
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under ``parent`` and delete it recursively on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if there is no such file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _to_json_safe(value: Any) -> Any:
    """Recursively convert dates to ISO strings and non-finite floats to None for strict JSON."""
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_safe(item) for item in value]
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value


def serialize_json(document: Any) -> str:
    """Serialize a document as strict, indented JSON."""
    return json.dumps(
        _to_json_safe(document), indent=2, ensure_ascii=False, default=str
    )


def write_json(spark: SparkSession, path: str, document: Any) -> str:
    """Write a document to a single JSON file and return the JSON string."""
    text = serialize_json(document)
    write_text(spark, path, text)
    return text
