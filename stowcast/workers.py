"""Make the package importable in the Python workers of a cluster."""

import io
import threading
import weakref
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from stowcast.sources import files
from stowcast.sources.scratch import new_scratch_path

_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()
_DISTRIBUTION_LOCK = threading.Lock()


def _iter_module_sources(
    package_dir: Traversable, archive_path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{archive_path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{archive_path}/{entry.name}", entry.read_bytes()


def distribute_package(spark: SparkSession) -> None:
    """Zip the stowcast package and distribute it to all executors, once per SparkContext."""
    with _DISTRIBUTION_LOCK:
        if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_module_sources(
                resources.files("stowcast"), "stowcast"
            ):
                archive.writestr(name, source)
        zip_path = f"{new_scratch_path(spark, 'stowcast')}.zip"
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
