"""Scratch space inside the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are kept there as Parquet. They survive the loss of any executor, and Spark plans the steps
after them from their real size.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from custlake import storage
from custlake.config import Environment

_owned_folders: set[str] = set()
_scope: ContextVar[set[str]] = ContextVar("scratch folders of the innermost scope")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, falling back to a temporary folder only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="custlake-"))
    return context.getCheckpointDir()


def allocate_folder(parent: str, label: str) -> str:
    """Allocate a unique folder path owned by this run. :func:`discard` only accepts paths allocated here."""
    folder = f"{parent}/{label}-{uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def allocate_scratch_folder(spark: SparkSession, label: str) -> str:
    """Allocate a folder path that is cleaned up by the enclosing :func:`scratch_scope` or :func:`discard_scratch`."""
    folder = allocate_folder(f"{get_checkpoint_folder(spark)}/custlake", label)
    _scope.get(set()).add(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders that this thread allocates in the block, so long-running jobs do not leak them."""
    scoped_folders: set[str] = set()
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders & _owned_folders:
            discard(spark, folder)


def create_scratch_environment(spark: SparkSession, name: str = "dev") -> Environment:
    """Create an environment with its own folders and databases, isolated from deployed environments."""
    return Environment(
        name,
        allocate_scratch_folder(spark, "lake"),
        prefix=f"scratch_{uuid4().hex[:12]}",
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, write the result to scratch space and read it back to truncate the lineage."""
    spark = rows.sparkSession
    folder = allocate_scratch_folder(spark, label)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but the copy is deleted when the block exits."""
    spark = rows.sparkSession
    folder = allocate_scratch_folder(spark, label)
    try:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        discard(spark, folder)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run obtained from :func:`allocate_folder`."""
    if folder not in _owned_folders:
        raise ValueError(f"{folder} was not made by this run")
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    _owned_folders.remove(folder)


def discard_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folders. DataFrames that read from them become unusable."""
    scratch_prefix = (
        f"{get_checkpoint_folder(spark)}/custlake/" if _owned_folders else ""
    )
    for folder in [
        folder for folder in _owned_folders if folder.startswith(scratch_prefix)
    ]:
        discard(spark, folder)
