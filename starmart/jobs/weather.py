"""Load weather deliveries into the hourly table, which retains the rows of every file.

The table is partitioned by the date in each file name, so the daily job and redelivered files
read only their own partitions, regardless of how much history is stored.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.concurrency import run_concurrently
from starmart.errors import SourceError
from starmart.jobs.runs import Run, Step, run_steps
from starmart.operators.frames import filter_partitions, named_columns, spread
from starmart.operators.joins import lookup
from starmart.quality.profiles import count_nulls
from starmart.scratch import cached, materialize
from starmart.settings import Settings
from starmart.sources import weather as feed
from starmart.sources.store import Snapshot, TableStore, Transaction

log = logging.getLogger(__name__)

MAX_RETRIES = 3
HOURLY_TABLE = "weather_hourly"
LOADS_TABLE = "weather_loads"
QUARANTINE_TABLE = "weather_set_aside"
STALE_SITES_TABLE = "weather_stale_sites"
FETCH_DAY = "fetch_day"

HOURLY_SCHEMA = f"""source_file string, entry_index int, site string, observed_at timestamp_ntz,
    temperature_c double, humidity_pct double, precipitation_mm double, latitude double,
    longitude double, loaded_at timestamp_ntz, {FETCH_DAY} int"""

# One row per loaded delivery; ``replaces`` is the ``received_at`` of the delivery it superseded.
LOADS_SCHEMA = "file_name string, received_at timestamp_ntz, replaces timestamp_ntz"


def run_weather(
    spark: SparkSession, settings: Settings, newest_only: bool = True
) -> Run:
    """Run the daily load, or backfill all available files if ``newest_only=False``."""
    load_fn = load_newest if newest_only else load_all

    def load_files() -> DataFrame:
        deliveries = feed.read_deliveries(spark, settings.location("deliveries"))
        return count_nulls(
            load_fn(deliveries, TableStore(spark, settings.location("weather")))
        )

    return run_steps(
        spark, settings, "weather", [Step("load", load_files, MAX_RETRIES)]
    )


def write_deliveries(txn: Transaction, deliveries: DataFrame) -> None:
    """Replace each file's rows with its latest valid delivery and quarantine invalid ones in full.

    A delivery that is no newer than the stored one is ignored, so loads are idempotent and can run
    in any order.
    """
    invalid_body_expr = f"IF(verdict = '{feed.VALID}', NULL, body) AS body"
    with cached(
        feed.documents(deliveries).selectExpr("* EXCEPT (body)", invalid_body_expr)
    ) as checked_df:
        run_concurrently(
            txn.spark,
            [
                lambda: _replace_files(txn, feed.sound(checked_df)),
                lambda: _quarantine_deliveries(txn, checked_df),
            ],
        )


def _replace_files(txn: Transaction, valid_df: DataFrame) -> None:
    """Upsert rows by file, using the load log to avoid scanning the hourly table for new files."""
    txn.create(HOURLY_TABLE, StructType.fromDDL(HOURLY_SCHEMA), FETCH_DAY)
    txn.create(LOADS_TABLE, StructType.fromDDL(LOADS_SCHEMA))
    incoming_files = valid_df.groupBy("file_name").agg(
        *named_columns(received_at="max(received_at)")
    )
    loaded_files = (
        txn.read(LOADS_TABLE)
        .groupBy("file_name")
        .agg(*named_columns(replaces="max(received_at)"))
    )
    joined_df = incoming_files.join(loaded_files, "file_name", "left")
    accepted_files = txn.append(
        LOADS_TABLE, joined_df.filter("replaces IS NULL OR replaces < received_at")
    )
    superseded_keys = _file_keys(accepted_files.filter("replaces IS NOT NULL"))
    documents = feed.get_latest_per_file(valid_df).join(
        accepted_files.select("file_name"), "file_name"
    )
    rebalanced_df = documents.select("*", _parse_fetch_day("file_name")).hint(
        "rebalance", FETCH_DAY
    )
    hourly_df = feed.explode_hourly_rows(rebalanced_df).select(
        "*", _parse_fetch_day("source_file")
    )
    txn.replace_keys(HOURLY_TABLE, superseded_keys, hourly_df)


def _parse_fetch_day(file_name_col: str) -> Column:
    return F.expr(
        f"int(left(substring_index({file_name_col}, '_', -1), 8)) AS {FETCH_DAY}"
    )


def _file_keys(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("file_name").alias("source_file"), _parse_fetch_day("file_name")
    )


def read_hourly_table(snapshot: Snapshot) -> DataFrame:
    """Return the hourly rows of all loaded files, without the partition column."""
    return snapshot.read(HOURLY_TABLE).drop(FETCH_DAY)


def _quarantine_deliveries(txn: Transaction, checked_df: DataFrame) -> None:
    invalid_df = checked_df.filter(f"verdict <> '{feed.VALID}'")
    quarantine_df = invalid_df.select(*feed.DELIVERY_KEY, "verdict", "body").distinct()
    txn.insert_absent(QUARANTINE_TABLE, quarantine_df, feed.DELIVERY_KEY)


def load_all(deliveries: DataFrame, store: TableStore) -> DataFrame:
    """Load every delivery and return the hourly table."""
    with store.transaction() as txn:
        write_deliveries(txn, spread(deliveries))
    return read_hourly_table(txn)


def load_newest(deliveries: DataFrame, store: TableStore) -> DataFrame:
    """Load only the latest file for each site and return the rows of those files.

    Files are selected by name alone, so no other file is opened. A site whose latest file is invalid
    gets no rows and is listed in ``weather_stale_sites``; there is no fallback to an older file.
    """
    file_names = deliveries.select("file_name")
    if file_names.isEmpty():
        raise SourceError("there is no weather file to load")
    parsed_names = feed.with_file_name_metadata(file_names).filter(
        "fetched_at IS NOT NULL"
    )
    latest_files = materialize(
        parsed_names.groupBy("site").agg(*named_columns(file_name="max(file_name)"))
    )
    with store.transaction() as txn:
        write_deliveries(
            txn, lookup(deliveries, latest_files, "file_name", "left_semi")
        )
        latest_keys = _file_keys(latest_files)
        pruned_df = filter_partitions(
            txn.read(HOURLY_TABLE), latest_keys.select(FETCH_DAY)
        ).drop(FETCH_DAY)
        hourly_df = lookup(pruned_df, latest_keys, "source_file", "left_semi")
        stale_sites = latest_files.join(
            txn.read(LOADS_TABLE), "file_name", "left_anti"
        ).select(latest_files.columns)
        stale_count, null_profile = run_concurrently(
            txn.spark,
            [
                lambda: txn.replace(STALE_SITES_TABLE, stale_sites).count(),
                count_nulls(hourly_df).first,
            ],
        )
    log.info("rows loaded and nulls per column: %s", null_profile.asDict())
    if stale_count:
        log.warning(
            "the newest file of %d sites is unsound; see %s",
            stale_count,
            STALE_SITES_TABLE,
        )
    return hourly_df


def get_latest_readings(store: TableStore) -> DataFrame:
    """Return the most recently loaded reading for each site and hour."""
    return feed.get_latest_per_hour(read_hourly_table(store.snapshot()))
