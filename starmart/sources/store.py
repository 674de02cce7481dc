"""Versioned Parquet tables with atomic multi-table commits.

Spark's overwrite mode clears a folder before writing, one table at a time. Here a load writes new
files alongside the old ones and then commits one small manifest that lists every table's files::

    <root>/<table>/load=<id>/part-*.parquet
    <root>/_versions/0000000007.json

Readers use the latest manifest, so they never see a partial or rejected load. Earlier versions
stay readable until their writer deletes their files. A store expects one writer at a time.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from itertools import dropwhile
from typing import Any
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.concurrency import run_concurrently
from starmart.errors import ConcurrentWrite, SourceError
from starmart.filesystem import FileSystem, enclosing
from starmart.operators.frames import filter_partitions, create_literal_df
from starmart.operators.joins import lookup
from starmart.scratch import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    temporary_folder,
    create_session_folder,
)

log = logging.getLogger(__name__)

VERSIONS_FOLDER = "_versions"
LOAD_PREFIX = "load="
SMALL_FILE_BYTES = 8 * 2**20

# Reads a table by name, like ``Snapshot.read``.
TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class ManifestEntry:
    """A table's manifest entry: its schema as JSON and its data folders or files."""

    schema: dict
    partition_by: str | None = None
    paths: Sequence[str] = ()


def _table_relative_path(file_uri: str) -> str:
    return file_uri[file_uri.rindex(f"/{LOAD_PREFIX}") + 1 :]


def _collect_distinct_files(uris_df: DataFrame) -> set[str]:
    """Collect one path per data file to the driver, as Spark itself does to plan a scan."""
    return {_table_relative_path(uri) for (uri,) in uris_df.distinct().collect()}


@dataclass
class Snapshot:
    """One version of all tables. ``notes`` holds lightweight metadata committed with them."""

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, ManifestEntry]
    notes: dict[str, Any]

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        if name not in self.tables:
            raise SourceError(f"{self.root} has no table {name}")
        return self._scan(name, self.tables[name].paths)

    def extends(self, base: "Snapshot") -> bool:
        """Return whether all changes since the ``base`` snapshot were appends."""
        return all(
            name in self.tables and set(table.paths) <= set(self.tables[name].paths)
            for name, table in base.tables.items()
        )

    def added_since(self, base: "Snapshot") -> "Snapshot":
        """Return only the data appended since ``base``, a snapshot this one :meth:`extends`."""
        base_paths = {path for table in base.tables.values() for path in table.paths}
        added = {
            name: replace(
                table, paths=[path for path in table.paths if path not in base_paths]
            )
            for name, table in self.tables.items()
        }
        return replace(self, tables=added)

    def retained(self, name: str) -> DataFrame:
        """Read every data file in the table's folder, regardless of version."""
        reader = self.spark.read.schema(self.schema(name))
        return reader.parquet(self.folder(name), recursiveFileLookup=True)

    def files(self, name: str) -> list[str]:
        """List the table's data files, relative to its folder."""
        return [_table_relative_path(uri) for uri in self.read(name).inputFiles()]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name].schema)

    def folder(self, name: str) -> str:
        return f"{self.root}/{quote(name, safe='')}"

    def _locations(self, name: str, paths: Iterable[str]) -> list[str]:
        return [f"{self.folder(name)}/{path}" for path in paths]

    def _scan(self, name: str, paths: Iterable[str]) -> DataFrame:
        schema = self.schema(name)
        locations = self._locations(name, paths)
        if not locations:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if self.tables[name].partition_by is None:
            return reader.parquet(*locations)
        return reader.option("basePath", self.folder(name)).parquet(*locations)[
            schema.names
        ]


@dataclass
class Transaction(Snapshot):
    """The next, uncommitted version of the store. Reads see the transaction's own writes."""

    scratch: str
    file_system: FileSystem

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` for reuse until the transaction ends."""
        return materialize(df, self.scratch, self.spark, HIGH_COMPRESSION_CODEC)

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(
            name, ManifestEntry(schema.toNullable().jsonValue(), partition_by)
        )

    def widen(self, name: str, schema: StructType) -> None:
        """Add any new columns in ``schema`` to the table. They are null for existing rows."""
        self.create(name, schema)
        current_schema = self.schema(name)
        new_fields = [
            field
            for field in schema.toNullable()
            if field.name not in current_schema.names
        ]
        merged_schema = StructType(current_schema.fields + new_fields).jsonValue()
        self.tables[name] = replace(self.tables[name], schema=merged_schema)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self.tables[name] = ManifestEntry(
            df.schema.toNullable().jsonValue(), partition_by
        )
        return self.append(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the written rows."""
        self.create(name, df.schema)
        load_path = self._write(name, df)
        self._point(name, [*self.tables[name].paths, load_path])
        return self._scan(name, [load_path])

    def insert_absent(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert the rows whose key is not yet in the table. ``df`` must have one row per key."""
        self.create(name, df.schema)
        return self.append(name, df.join(self.read(name), list(keys), "left_anti"))

    def replace_partitions(
        self, name: str, df: DataFrame, values: Sequence[int]
    ) -> None:
        """Overwrite the given partitions from ``df``, emptying any that have no rows in it."""
        column = self.tables[name].partition_by
        partitions = {f"{column}={value}" for value in values}
        retained_paths = self._all_but(
            name, {f for f in self.files(name) if f.split("/")[1] in partitions}
        )
        self._point(
            name,
            [*retained_paths, self._write(name, df.filter(df[column].isin(*values)))],
        )

    def replace_keys(self, name: str, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching the distinct keys in ``keys_df`` and insert ``df``.

        This covers inserts, updates and deletes. Only the table's key columns are scanned, and
        only files containing a matching key are rewritten. If ``keys_df`` includes the table's
        partition column, other partitions are pruned from the scan.
        """
        retained_paths, load_path = run_concurrently(
            self.spark,
            [lambda: self._without(name, keys_df), lambda: self._write(name, df)],
        )
        self._point(name, [*retained_paths, load_path])

    def rewrite_after(
        self, name: str, keep_count: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Keep the table's first ``keep_count`` loads and rewrite the rest with ``transform``."""
        paths = self.tables[name].paths
        rewritten_path = self._write(
            name, transform(self._scan(name, paths[keep_count:]))
        )
        self._point(name, [*paths[:keep_count], rewritten_path])

    def compact(self, name: str, small_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact the small files that accumulate in each partition, without changing the data."""
        if not self.tables[name].paths:
            return
        listing_df = self.spark.read.format("binaryFile").load(
            self._locations(name, self.tables[name].paths), recursiveFileLookup=True
        )
        small_files = _collect_distinct_files(
            listing_df.filter(f"length < {small_bytes}").select("path")
        )
        partition_columns = (
            [column] if (column := self.tables[name].partition_by) else []
        )
        file_partitions = {
            file: file.split("/")[1] if partition_columns else ""
            for file in small_files
        }
        file_counts = Counter(file_partitions.values())
        if files_to_compact := {
            file for file in small_files if file_counts[file_partitions[file]] > 1
        }:
            compacted_path = self._write(
                name,
                self._scan(name, files_to_compact).hint(
                    "rebalance", *partition_columns
                ),
            )
            self._point(name, [*self._all_but(name, files_to_compact), compacted_path])

    def _without(self, name: str, keys_df: DataFrame) -> Sequence[str]:
        """Rewrite files to drop the rows matching ``keys_df`` and return the table's new paths."""
        if not self.tables[name].paths:
            return ()
        stored_df = self.read(name).selectExpr(
            *keys_df.columns, "_metadata.file_path AS _file"
        )
        if (partition_column := self.tables[name].partition_by) in keys_df.columns:
            stored_df = filter_partitions(stored_df, keys_df.select(partition_column))
        affected_files = _collect_distinct_files(
            lookup(stored_df, keys_df, keys_df.columns, "left_semi").select("_file")
        )
        if not affected_files:
            return self.tables[name].paths
        unmatched_df = lookup(
            self._scan(name, affected_files), keys_df, keys_df.columns, "left_anti"
        )
        return [*self._all_but(name, affected_files), self._write(name, unmatched_df)]

    def _all_but(self, name: str, excluded_files: set[str]) -> list[str]:
        """Return the table's paths minus ``excluded_files``, expanding only affected folders."""
        manifest_paths = set(self.tables[name].paths)
        affected_paths = {path for file in excluded_files for path in enclosing(file)}
        retained_paths = set()
        for file in set(self.files(name)) - excluded_files:
            candidate_paths = dropwhile(
                lambda path: path not in manifest_paths, enclosing(file)
            )
            retained_paths.add(
                next(path for path in candidate_paths if path not in affected_paths)
            )
        return sorted(retained_paths)

    def _write(self, name: str, df: DataFrame) -> str:
        load_path = self.file_system.claim(
            self.folder(name), f"{LOAD_PREFIX}v{self.version}"
        )
        df.to(self.schema(name)).write.parquet(
            f"{self.folder(name)}/{load_path}",
            partitionBy=self.tables[name].partition_by,
            compression=HIGH_COMPRESSION_CODEC,
        )
        return load_path

    def _point(self, name: str, paths: Sequence[str]) -> None:
        self.tables[name] = replace(self.tables[name], paths=paths)


class TableStore:
    """A folder of tables that are committed together atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._version_seen = 0

    def latest_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none.

        A stream commits a version per micro-batch, so manifests are listed only once. Later calls
        probe forward from the last version seen.
        """
        version = self._version_seen
        if not version:
            stems = (
                n.removesuffix(".json")
                for n in self._files.names(f"{self.root}/{VERSIONS_FOLDER}")
            )
            version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        while self._files.exists(self._manifest(version + 1)):
            version += 1
        self._version_seen = version
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version``, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self._files.read_text(self._manifest(version)))
        tables = {
            name: ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read a table's latest version. Use a snapshot for consistent reads across tables."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit everything written in the ``with`` block, or nothing if the block raises."""
        base = self.snapshot()
        with temporary_folder(self.spark, "transaction") as scratch:
            tables = dict(base.tables)
            notes = dict(base.notes)
            txn = Transaction(
                self.spark,
                self.root,
                base.version + 1,
                tables,
                notes,
                scratch,
                self._files,
            )
            yield txn
            if (txn.tables, txn.notes) != (base.tables, base.notes):
                self._publish(txn)

    def free_replaced(self) -> list[str]:
        """Delete the files written by this instance that the latest version does not reference.

        Call this between transactions, once no reader needs an earlier version. Other writers'
        files are never deleted: their unused loads are logged and returned for them to clean up.
        """
        latest = self.snapshot()
        referenced_paths = {
            f"{latest.folder(name)}/{p}"
            for name in latest.tables
            for p in latest.tables[name].paths
        }
        self._files.release(referenced_paths)
        load_paths = {
            f"{folder}/{entry}"
            for folder in map(latest.folder, latest.tables)
            for entry in self._files.names(folder)
            if entry.startswith(LOAD_PREFIX)
        }
        unreferenced_paths = sorted(
            load_paths.difference(*map(enclosing, referenced_paths))
        )
        for load_path in unreferenced_paths:
            log.warning(
                "%s is no longer used, but stays because another run wrote it",
                load_path,
            )
        return unreferenced_paths

    def _manifest(self, version: int) -> str:
        return f"{self.root}/{VERSIONS_FOLDER}/{version:010d}.json"

    def _publish(self, txn: Transaction) -> None:
        tables = {name: asdict(table) for name, table in txn.tables.items()}
        temp_path = f"{self.root}/{VERSIONS_FOLDER}/{uuid4().hex}.pending"
        self._files.write_text(
            temp_path, json.dumps({"tables": tables, "notes": txn.notes})
        )
        try:
            self._files.rename(temp_path, self._manifest(txn.version))
        except FileExistsError as exc:
            raise ConcurrentWrite(
                f"version {txn.version} of {self.root} exists"
            ) from exc


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """Open the store at ``root``, or a temporary store that lasts until the application ends."""
    return TableStore(spark, root or create_session_folder(spark, "tables"))
