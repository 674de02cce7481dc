"""Streaming jobs that ingest whole files: CSV exports and weather deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmart.jobs.landing import write_records
from starmart.jobs.weather import write_deliveries
from starmart.operators.frames import spread
from starmart.sources import weather as feed
from starmart.sources.files import stream_files
from starmart.sources.store import TableStore, Transaction
from starmart.streaming.sinks import KeyedTable, create_store_writer

LATEST_READINGS = KeyedTable("weather_latest", feed.HOUR_KEY, feed.LATEST_LOAD_ORDER)


def land_exports(exports: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append each incoming CSV file to its staging table, adding any new columns to the schema."""
    return create_store_writer(
        exports, store, "land_exports", write_records, compact=True
    )


def land_folder(folder: str, store: TableStore) -> DataStreamWriter:
    """Like :func:`land_exports`, but for files in ``folder``; the stream only lists them."""
    file_stream = stream_files(store.spark, folder, ".csv")
    return create_store_writer(
        file_stream, store, "land_folder", write_records, compact=True
    )


def ingest_weather(deliveries: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain the same hourly weather table as the batch job."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        write_deliveries(txn, spread(batch_df))

    return create_store_writer(
        deliveries, store, "ingest_weather", process_batch, compact=True
    )


def track_latest_weather(deliveries: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert the latest reading for each site and hour. Readings are never deleted."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_df = feed.sound(feed.documents(spread(batch_df)))
        LATEST_READINGS.upsert(txn, feed.get_candidate_hourly_rows(valid_df))

    return create_store_writer(deliveries, store, "track_latest_weather", process_batch)
