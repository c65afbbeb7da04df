"""Distribute this library to executors so Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from custlake import storage
from custlake.workspace import get_checkpoint_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to executors once per application, so they do not need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_path = Path(__file__).parent
    zip_buffer = io.BytesIO()
    # If the package is not a directory, it was already submitted as an archive.
    if package_path.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_path.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_path.parent))
        zip_path = (
            f"{get_checkpoint_folder(spark)}/{package_path.name}-{uuid4().hex}.zip"
        )
        storage.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(storage.qualify_path(spark, zip_path))
    _shipped_contexts.add(spark.sparkContext)
