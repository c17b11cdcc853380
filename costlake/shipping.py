"""Distribute this package to executors so tasks can import it without a local installation."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from costlake.storage import create_scratch_folder, write_bytes

_PACKAGE = Path(__file__).parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and send them to the executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already
    distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in _PACKAGE.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(_PACKAGE.parent))
        zip_path = (
            f"{create_scratch_folder(spark, 'package')}/costlake-{uuid.uuid4().hex}.zip"
        )
        write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)
