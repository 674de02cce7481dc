"""Expose published tables to SQL users through the session's catalog."""

import re
from collections.abc import Sequence
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from starmart.concurrency import run_concurrently
from starmart.errors import SettingsError, SourceError
from starmart.filesystem import FileSystem
from starmart.functions.text import quoted
from starmart.operators.frames import create_literal_df
from starmart.sources.store import Snapshot

_STATISTICS_SCHEMA = """column_name string, row_count bigint, null_count bigint,
    approx_distinct bigint, min_value string, max_value string"""


def register_views(
    snapshot: Snapshot, database: str, table_names: Sequence[str]
) -> dict[str, str]:
    """Create or replace ``<database>.<name>`` views over a snapshot and return each view's source.

    Each version gets its own external table, so a view switches in one step. The tables are
    analysed to give the cost-based optimiser column statistics, and earlier versions are dropped
    from the catalog. No data files are modified. An unpartitioned table that spans several folders
    after merges cannot be a catalog table, so its view reads the files directly by path.
    """
    spark, database = snapshot.spark, quoted(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    existing_names = [
        row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()
    ]

    def register_view(name: str) -> str:
        table = snapshot.tables[name]
        versioned_name = f"{name}_v{snapshot.version}"
        folder = FileSystem(spark, snapshot.root).qualified(snapshot.folder(name))
        if table.partition_by or len(table.paths) <= 1:
            source = f"{database}.{quoted(versioned_name)}"
            _create_external_table(snapshot, name, source, folder)
            spark.sql(f"ANALYZE TABLE {source} COMPUTE STATISTICS FOR ALL COLUMNS")
        else:
            source = "parquet." + quoted(f"{folder}/{{{','.join(table.paths)}}}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{quoted(name)} AS SELECT * FROM {source}"
        )
        for existing_name in existing_names:
            if existing_name != versioned_name and re.fullmatch(
                rf"{re.escape(name)}_v\d+", existing_name
            ):
                _drop_external_table(
                    spark, f"{database}.{quoted(existing_name)}", folder
                )
        return source

    sources = run_concurrently(
        spark, [partial(register_view, name) for name in table_names]
    )
    return dict(zip(table_names, sources, strict=True))


def read_column_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Read an analysed table's column statistics from the catalog, without scanning its data."""

    def describe_extended(target: str) -> dict[str, str]:
        rows = spark.sql(f"DESCRIBE EXTENDED {target}").collect()
        return {row[0]: row[1] for row in rows if row[1] != "NULL"}

    row_count = int(re.search(r"(\d+) rows", describe_extended(table)["Statistics"])[1])
    stats_rows = []
    for column in spark.table(table).columns:
        stats = describe_extended(f"{table} {quoted(column)}")
        counts = int(stats["num_nulls"]), int(stats["distinct_count"])
        stats_rows.append(
            (column, row_count, *counts, stats.get("min"), stats.get("max"))
        )
    return create_literal_df(spark, stats_rows, _STATISTICS_SCHEMA)


def _create_external_table(
    snapshot: Snapshot, name: str, qualified_name: str, folder: str
) -> None:
    """Create the external table if missing. Its comment records the folder and a path checksum."""
    spark = snapshot.spark
    table = snapshot.tables[name]
    comment = f"{folder} {crc32(' '.join(table.paths).encode()):08x}"
    if not spark.catalog.tableExists(qualified_name):
        partition_clause = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        location = (
            folder
            if partition_clause
            else f"{folder}/{next(iter(table.paths), 'empty')}"
        )
        FileSystem(spark, folder).make_folder(location)
        spark.sql(
            f"""CREATE TABLE {qualified_name} ({snapshot.schema(name).toDDL()}) USING parquet
            {partition_clause} LOCATION {_sql_string_literal(location)} COMMENT {_sql_string_literal(comment)}"""
        )
    elif spark.catalog.getTable(qualified_name).description != comment:
        raise SettingsError(
            f"{qualified_name} belongs to another store; choose another database"
        )
    if table.partition_by and (folders := _partition_folders(snapshot, name)):
        partition_specs = (
            f"PARTITION ({partition}) LOCATION {_sql_string_literal(f'{folder}/{path}')}"
            for partition, path in folders.items()
        )
        spark.sql(
            f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )


def _partition_folders(snapshot: Snapshot, name: str) -> dict[str, str]:
    """Map each ``column=value`` partition to its folder. Each must be exactly one whole folder."""
    paths = {file.rpartition("/")[0] for file in snapshot.files(name)}
    folders = {path.partition("/")[2]: path for path in paths}
    if len(folders) < len(paths) or any(
        p.count("/") > 1 for p in snapshot.tables[name].paths
    ):
        raise SourceError(
            f"a partition of {name} is not one whole folder, as the catalog needs"
        )
    return folders


def _drop_external_table(spark: SparkSession, qualified_name: str, folder: str) -> None:
    """Drop a catalog table only if :func:`_create_external_table` created it for ``folder``."""
    table = spark.catalog.getTable(qualified_name)
    if (
        table.tableType == "EXTERNAL"
        and (table.description or "").rpartition(" ")[0] == folder
    ):
        spark.sql(f"DROP TABLE {qualified_name}")


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
