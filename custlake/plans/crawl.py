"""Discover landed Parquet folders and sync the bronze catalog with them. Data files are never modified."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from custlake import storage
from custlake.config import Layer
from custlake.session import run_concurrently
from custlake.sinks import catalog
from custlake.sources.footers import infer_merged_schema

log = logging.getLogger(__name__)

DEPRECATED_PROPERTY = "deprecated"

_PARQUET_MAGIC = b"PAR1"


class TableFolder(NamedTuple):
    path: str
    partition_by: tuple[str, ...]


class ColumnDrift(NamedTuple):
    column: str
    old_type: str | None
    new_type: str | None

    @property
    def kind(self) -> str:
        if self.old_type is None:
            return "added"
        if self.new_type is None:
            return "removed"
        return "same" if self.old_type == self.new_type else "retyped"


@dataclass(frozen=True)
class CrawledTable:
    """A table's column types in the catalog before and after a crawl."""

    name: str
    old_types: dict[str, str]
    new_types: dict[str, str]
    deprecated: bool = False

    def drift(self) -> list[ColumnDrift]:
        columns = {**self.old_types, **self.new_types}
        return [
            ColumnDrift(column, self.old_types.get(column), self.new_types.get(column))
            for column in columns
        ]


def crawl(
    spark: SparkSession, folders: Sequence[str], layer: Layer
) -> list[CrawledTable]:
    """Register an external table for each folder of data files at or below ``folders``.

    A table's schema is merged from all its files, using the widest type of each column, and applies to every
    partition. Changed schemas are updated. A table whose folder is missing keeps its last schema and is marked as
    deprecated until the folder reappears. Tables located outside ``folders`` are left unchanged, unless a discovered
    folder has the same name.
    """
    catalog.ensure_database(spark, layer)
    roots = [storage.qualify_path(spark, folder) for folder in folders]
    registered_names = catalog.list_table_names(spark, layer.database)
    catalog_entries = dict(
        zip(
            registered_names,
            run_concurrently(
                spark,
                lambda name: catalog.describe_table(spark, layer.table(name)),
                registered_names,
            ),
        )
    )
    discovered = _assign_table_names(
        [table for root in roots for table in _find_table_folders(spark, root)],
        catalog_entries,
    )

    def sync_table(name: str) -> CrawledTable | None:
        entry = catalog_entries.get(name)
        old_types = dict(entry.columns) if entry else {}
        if name in discovered:
            path, partition_by = discovered[name]
            schema = infer_merged_schema(spark, path)
            properties = {DEPRECATED_PROPERTY: "false"}
            catalog.register(
                spark,
                layer,
                name,
                path,
                schema,
                partition_by=partition_by,
                properties=properties,
            )
            return CrawledTable(
                name, old_types, dict(spark.table(layer.table(name)).dtypes)
            )
        if any(f"{entry.location}/".startswith(f"{root}/") for root in roots):
            catalog.set_properties(
                spark, layer.table(name), {DEPRECATED_PROPERTY: "true"}
            )
            return CrawledTable(name, old_types, old_types, deprecated=True)
        return None

    crawled = [
        table
        for table in run_concurrently(
            spark, sync_table, sorted({*discovered, *registered_names})
        )
        if table
    ]
    for table in crawled:
        changes = [
            f"{drift.column} {drift.kind}"
            for drift in table.drift()
            if drift.kind != "same"
        ]
        log.info(
            "%s: %s",
            table.name,
            "deprecated" if table.deprecated else ", ".join(changes) or "unchanged",
        )
    return crawled


def _find_table_folders(spark: SparkSession, folder: str) -> Iterator[TableFolder]:
    partition_by = _infer_partition_columns(spark, folder)
    if partition_by is not None:
        yield TableFolder(folder, partition_by)
        return
    for entry in sorted(storage.list_visible_entries(spark, folder)):
        if entry.is_folder:
            yield from _find_table_folders(spark, entry.path)


def _infer_partition_columns(
    spark: SparkSession, folder: str
) -> tuple[str, ...] | None:
    """Infer the partition columns from the ``column=value`` folders above the first Parquet file.

    Parquet files are detected by their magic bytes, regardless of name. Return ``None`` if there are none.
    """
    for entry in storage.list_visible_entries(spark, folder):
        if (
            not entry.is_folder
            and storage.read_first_bytes(spark, entry.path, len(_PARQUET_MAGIC))
            == _PARQUET_MAGIC
        ):
            return ()
        if entry.is_folder and "=" in entry.name:
            subpartition_cols = _infer_partition_columns(spark, entry.path)
            if subpartition_cols is not None:
                return (entry.name.split("=")[0], *subpartition_cols)
    return None


def _assign_table_names(
    folders: Sequence[TableFolder], catalog_entries: Mapping[str, catalog.TableEntry]
) -> dict[str, TableFolder]:
    """Name each table after its folder, prefixing parent folder names to resolve collisions.

    A registered folder keeps its table name, so queries are not redirected to a same-named folder that appears in
    another database.
    """
    unassigned = {folder.path: folder for folder in folders}
    folders_by_name = {
        name: unassigned.pop(entry.location)
        for name, entry in catalog_entries.items()
        if entry.location in unassigned
    }
    for path, folder in unassigned.items():
        *parents, name = [
            re.sub("[^a-z0-9]", "_", part) for part in path.lower().split("/")
        ]
        while name in folders_by_name:
            name = f"{parents.pop()}_{name}"
        folders_by_name[name] = folder
    return folders_by_name
