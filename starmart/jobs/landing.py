"""Land CSV exports as string-typed staging tables, one per source."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.concurrency import run_concurrently
from starmart.errors import SourceError
from starmart.functions.text import quoted
from starmart.jobs.runs import MAX_RETRIES, Run, Step, run_steps
from starmart.operators.frames import create_literal_df, named_columns, union_all
from starmart.settings import Settings, dataset_name
from starmart.sources import raw_zone
from starmart.sources.exports import select_csv_files, headers, read_exports, records
from starmart.sources.staging import SOURCE_FILE, STAR_SOURCES
from starmart.sources.store import TableStore, Transaction

# When a file is read as a single row larger than this, its records are rebalanced across tasks.
HUGE_ROW_BYTES = 8 * 2**20

# Name of the table of landed file paths, and of the metadata key for the version it is complete up
# to. It has no underscore, so it cannot collide with a staging table name.
LANDED_FILES = "landed-files"


@dataclass
class _FileLayout:
    """Metadata for one table's source files. Header names are ordered by average position."""

    file_count: int = 0
    header_names: list[str] = field(default_factory=list)
    has_huge_file: bool = False


def run_upload(spark: SparkSession, settings: Settings) -> Run:
    """Upload unmodified copies of a folder of exports to the raw zone."""

    def upload() -> DataFrame:
        target = settings.location("raw_zone")
        exports = read_exports(spark, settings.location("exports"))
        return raw_zone.summarise_receipts(
            raw_zone.upload(exports, target, settings.raw_prefix)
        )

    return run_steps(spark, settings, "upload", [Step("upload", upload, MAX_RETRIES)])


def make_landing_step(spark: SparkSession, settings: Settings) -> Step:
    """Create the landing step that starts both the warehouse job and the model job."""

    def land_exports() -> DataFrame:
        exports = read_exports(spark, settings.location("exports"))
        return land(exports, TableStore(spark, settings.location("staging")))

    return Step("land", land_exports, MAX_RETRIES)


def land(exports: DataFrame, store: TableStore) -> DataFrame:
    """Atomically overwrite the staging tables for ``exports`` and return a per-table summary."""
    with store.transaction() as load:
        file_counts = write_records(load, exports, replace=True)
        if not file_counts:
            raise SourceError("there is no CSV file to land")
    return union_all(
        _summarize_table(name, load.read(name), n) for name, n in file_counts.items()
    )


def land_new_files(exports: DataFrame, store: TableStore) -> None:
    """Append records from files that have not been landed yet, without opening any other file.

    Files are tracked by path, and each path is committed in the same transaction as its records.
    Star schema sources with no files yet get empty tables.
    """
    dataset = dataset_name(store.spark)
    with store.transaction() as load:
        manifest_is_current = load.notes.get(LANDED_FILES) == load.version - 1
        if not manifest_is_current:
            load.replace(LANDED_FILES, _get_landed_file_paths(load))
        paths_df = select_csv_files(exports).select("file_path")
        new_paths_df = load.pin(
            paths_df.join(load.read(LANDED_FILES), "file_path", "left_anti")
        )
        min_path, max_path = new_paths_df.selectExpr(
            "min(file_path)", "max(file_path)"
        ).first()
        if manifest_is_current and min_path is None:
            return
        for source in STAR_SOURCES:
            load.widen(f"{dataset}_{source.name}", StructType.fromDDL(source.schema))
        if min_path is not None:
            # When the files are stored in a table, the range filter skips earlier exports' row groups.
            candidates_df = exports.filter(
                F.col("file_path").between(min_path, max_path)
            )
            write_records(
                load, candidates_df.join(new_paths_df, "file_path", "left_semi")
            )
            load.append(LANDED_FILES, new_paths_df)
        load.notes[LANDED_FILES] = load.version


def _get_landed_file_paths(load: Transaction) -> DataFrame:
    """Return the ``file_path`` of every file with a staged row, whichever job landed it."""
    staging_tables = [
        name for name in load.tables if SOURCE_FILE in load.schema(name).names
    ]
    path_dfs = [
        load.read(name).selectExpr(f"{SOURCE_FILE} AS file_path")
        for name in staging_tables
    ]
    return union_all(
        [create_literal_df(load.spark, [], "file_path string"), *path_dfs]
    ).distinct()


def write_records(
    load: Transaction, exports: DataFrame, replace: bool = False
) -> dict[str, int]:
    """Write each file's records to its staging table and return the file count per table.

    Files are routed by path. After an initial scan of all headers, each table's write opens only
    its own files and makes no intermediate copies.
    """
    is_large_expr = (
        f"size_bytes > {HUGE_ROW_BYTES}" if "content" in exports.columns else "false"
    )
    files_df = select_csv_files(exports).withColumn(
        "huge", F.expr(f"({is_large_expr}) IS TRUE")
    )
    layouts = _collect_file_layouts(headers(files_df, "staging_table", "huge"))

    def write_table(table: str, layout: _FileLayout) -> None:
        existing_columns = (
            [] if replace or table not in load.tables else load.schema(table).names
        )
        column_mapping = column_names(layout.header_names, existing_columns)
        table_files_df = files_df.filter(files_df.staging_table == table)
        records_df = records(table_files_df.filter("NOT huge"), column_mapping)
        if layout.has_huge_file:
            records_df = records_df.union(
                records(table_files_df.filter("huge"), column_mapping).hint("rebalance")
            )
        if replace:
            load.replace(table, records_df)
        else:
            load.widen(table, records_df.schema)
            load.append(table, records_df)

    run_concurrently(
        load.spark, [partial(write_table, *item) for item in layouts.items()]
    )
    return {table: layout.file_count for table, layout in layouts.items()}


def _collect_file_layouts(headers_df: DataFrame) -> dict[str, _FileLayout]:
    """Return each table's file layout, collecting one row per table and header name.

    Each file is counted once, under its first header name.
    """
    agg_exprs = named_columns(
        place="avg(place)", files="count_if(coalesce(place, 0) = 0)", huge="any(huge)"
    )
    exploded_df = headers_df.selectExpr(
        "*", "posexplode_outer(header) AS (place, name)"
    )
    header_stats = (
        exploded_df.groupBy("staging_table", "name").agg(*agg_exprs).collect()
    )
    layouts = defaultdict(_FileLayout)
    for row in sorted(header_stats, key=lambda row: (row.place or 0, row.name or "")):
        layout = layouts[row.staging_table]
        layout.file_count += row.files
        layout.has_huge_file |= row.huge
        if row.name is not None:
            layout.header_names.append(row.name)
    return layouts


def column_names(
    header_names: Sequence[str], stored: Sequence[str] = ()
) -> dict[str, str]:
    """Map header names to column names, leaving them unchanged where they are unambiguous in Spark.

    A name gets a suffix if it is empty, matches the lineage column or differs from another only in
    case. The suffix is a hash of the name, so the mapping is stable across loads.
    """
    canonical_names = {column.lower(): column for column in stored} | {
        "": None,
        SOURCE_FILE: None,
    }
    for name in sorted(header_names, reverse=True):
        canonical_names.setdefault(name.lower(), name)
    return {
        name: (
            name
            if canonical_names[name.lower()] == name
            else f"{name}_{crc32(name.encode()):08x}"
        )
        for name in header_names
    }


def _summarize_table(table: str, df: DataFrame, file_count: int) -> DataFrame:
    columns = [quoted(column) for column in df.columns if column != SOURCE_FILE]
    null_count_exprs = [f"count_if({column} IS NULL)" for column in columns]
    return df.agg(
        *named_columns(
            table_name=F.lit(table),
            file_count=f"{file_count}L",
            row_count="count(*)",
            column_count=str(len(columns)),
            null_cells=" + ".join(["0L", *null_count_exprs]),
        )
    )
