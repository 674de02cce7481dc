"""Ingest full-table exports: archive them, validate headers and load the copies into staging."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import CheckFailed
from starmart.functions.measures import total
from starmart.functions.text import quoted
from starmart.jobs.landing import write_records
from starmart.jobs.runs import MAX_RETRIES, Run, Step, run_steps
from starmart.operators.frames import named_columns, aggregate_per_column, union_all
from starmart.quality.profiles import MetricExpressions
from starmart.quality.sources import check_headers
from starmart.scratch import materialize
from starmart.settings import Settings
from starmart.sources import raw_zone
from starmart.sources.exports import select_csv_files, read_exports, record_bytes
from starmart.sources.staging import ALL_SOURCES, SOURCE_FILE
from starmart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

# Published with the staging tables: one row per file, listing any missing declared columns.
HEADER_CHECK_RESULTS = "header-verdicts"


class IngestionJob:
    """Overwrite the staging tables with verified copies of the exports.

    Staging is loaded from the raw zone, so it contains only archived data. Rerunning the same
    instance deletes the staging files that it previously wrote and has since replaced.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.staging = TableStore(spark, settings.location("staging"))
        self._copies: DataFrame | None = None
        self._verdicts: DataFrame | None = None
        self._tables: list[str] = []

    def run(self, strict: bool = False) -> Run:
        """Run ``archive``, ``headers``, ``land`` and ``measure`` (see :func:`profile_staging`).

        A file with missing declared columns is loaded with nulls in them and marked as failed. With
        ``strict`` it fails the run instead, before staging is modified.
        """
        steps = [
            Step("archive", self._archive, MAX_RETRIES),
            Step("headers", partial(self._check_headers, strict), MAX_RETRIES),
            Step("land", self._land, MAX_RETRIES),
            Step("measure", self._measure, MAX_RETRIES),
        ]
        return run_steps(self.spark, self.settings, "intake", steps)

    def _archive(self) -> DataFrame:
        raw_zone_path = self.settings.location("raw_zone")
        prefix = self.settings.raw_prefix
        exports = read_exports(self.spark, self.settings.location("exports"))
        upload_results = raw_zone.upload(exports, raw_zone_path, prefix)
        self._copies = raw_zone.copies(upload_results, raw_zone_path, prefix)
        return raw_zone.summarise_receipts(upload_results)

    def _check_headers(self, strict: bool) -> DataFrame:
        """Validate file headers. Undeclared sources have no required columns, so they pass."""
        declared_results = check_headers(self._copies, ALL_SOURCES)
        all_results = self._copies.select("file_path").join(
            declared_results, "file_path", "left"
        )
        self._verdicts = materialize(
            all_results.fillna({"passed": True, "missing_columns": ""})
        )
        failed_df = self._verdicts.filter("NOT passed")
        failed_count, first_path = failed_df.selectExpr(
            "count(*)", "min(file_path)"
        ).first()
        if failed_count:
            message = f"{failed_count} files lack declared columns, the first of them {first_path}"
            if strict:
                raise CheckFailed(message, failed_df)
            log.warning(message)
        return self._verdicts

    def _land(self) -> None:
        with self.staging.transaction() as txn:
            self._tables = list(write_records(txn, self._copies, replace=True))
            txn.replace(HEADER_CHECK_RESULTS, self._verdicts)
        self.staging.free_replaced()

    def _measure(self) -> DataFrame:
        """Materialize the staging profile, because the next run deletes the underlying files."""
        return materialize(
            profile_staging(self.staging.snapshot(), self._tables, self._copies)
        )


def profile_staging(
    snapshot: Snapshot, tables: list[str], archived_files: DataFrame
) -> DataFrame:
    """Profile the staged tables and ``archived_files``, returning one row per table and column.

    ``record_bytes`` excludes headers. ``retained_rows`` counts the rows of all versions still in
    storage, so it exceeds ``row_count`` until superseded versions are deleted.
    """

    def profile_table(table: str) -> DataFrame:
        column_stats = _compute_column_stats(snapshot.read(table))
        retained_count = snapshot.retained(table).selectExpr("count(*)").scalar()
        return column_stats.select(
            "*", *named_columns(table_name=F.lit(table), retained_rows=retained_count)
        )

    table_sizes = (
        record_bytes(select_csv_files(archived_files), "staging_table")
        .groupBy(F.col("staging_table").alias("table_name"))
        .agg(*named_columns(record_bytes="sum(record_bytes)"))
    )
    column_stats = union_all(map(profile_table, tables)).filter(
        F.col("column_name") != SOURCE_FILE
    )
    return column_stats.join(table_sizes, "table_name").select(
        "table_name",
        "column_name",
        "record_bytes",
        "row_count",
        "retained_rows",
        "null_count",
        "distinct_count",
        "total_length",
    )


def _compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute row, null, distinct and character counts per ``column_name`` of an all-string table.

    Distinct values are counted separately, as (column index, value) pairs. In a single aggregation,
    every value would carry a slot for each column and every other metric.
    """

    def build_metric_exprs(index: int, column: str) -> MetricExpressions:
        return {
            "place": str(index),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "total_length": total(f"length({column})", "bigint"),
        }

    counts = aggregate_per_column(
        df, {c: build_metric_exprs(i, quoted(c)) for i, c in enumerate(df.columns)}
    )
    columns_sql = ", ".join(map(quoted, df.columns))
    distinct_values = df.selectExpr(
        f"posexplode(array({columns_sql})) AS (place, value)"
    ).distinct()
    distinct_counts = distinct_values.groupBy("place").agg(
        *named_columns(distinct_count="count(value)")
    )
    return (
        counts.join(distinct_counts, "place", "left")
        .fillna({"distinct_count": 0})
        .drop("place")
    )
