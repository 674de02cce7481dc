"""Run streaming jobs against live input folders.

CSV exports and weather files are read from the same locations as in the batch jobs. Orders, items
and payments arrive as Parquet in ``<inbox>/raw_<source>/``. Static tables are read at job startup.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.settings import Settings
from starmart.sources.staging import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, Source, Staging
from starmart.sources.store import TableStore
from starmart.sources.weather import read_deliveries
from starmart.streaming import alerts, files, items, orders


@dataclass(frozen=True)
class JobInputs:
    """The streaming sources and static tables configured in the settings."""

    spark: SparkSession
    settings: Settings

    def deliveries(self) -> DataFrame:
        return read_deliveries(
            self.spark, self.settings.location("deliveries"), stream=True
        )

    def rows(self, source: Source) -> DataFrame:
        path_glob = f"{self.settings.location('inbox')}/{source.table}/*.parquet"
        return self.spark.readStream.schema(source.schema).parquet(path_glob)

    def staging(self) -> Staging:
        return Staging.open(self.spark, self.settings.location("staging"))


JOBS: dict[str, Callable[[JobInputs, TableStore], DataStreamWriter]] = {
    "exports": lambda inputs, store: files.land_folder(
        inputs.settings.location("exports"), store
    ),
    "weather": lambda inputs, store: files.ingest_weather(inputs.deliveries(), store),
    "weather_latest": lambda inputs, store: files.track_latest_weather(
        inputs.deliveries(), store
    ),
    "orders": lambda inputs, store: orders.upsert_orders(inputs.rows(ORDERS), store),
    "daily_orders": lambda inputs, store: orders.count_daily_orders(
        inputs.rows(ORDERS), store
    ),
    "overdue_alerts": lambda inputs, store: alerts.alert_overdue(
        inputs.rows(ORDERS), store
    ),
    "locations": lambda inputs, store: orders.track_locations(
        inputs.rows(ORDERS), store, inputs.staging().current(CUSTOMERS)
    ),
    "payment_matches": lambda inputs, store: orders.match_payments(
        inputs.rows(ORDERS), inputs.rows(PAYMENTS), store
    ),
    "monthly_sales": lambda inputs, store: items.track_monthly_sales(
        inputs.rows(ITEMS), store, inputs.staging()
    ),
    "item_quality": lambda inputs, store: items.check_items(
        inputs.rows(ITEMS), store, inputs.staging()
    ),
}


def open_job_store(spark: SparkSession, settings: Settings, job: str) -> TableStore:
    """Open the store for a job's tables and checkpoint. The ``exports`` store can serve as staging.

    Only the weather job shares a store with its batch job, because its file loads are idempotent.
    """
    if job == "weather":
        return TableStore(spark, settings.location("weather"))
    return TableStore(spark, f"{settings.location('streams')}/{job}")


def start(
    spark: SparkSession, settings: Settings, job: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume ``job``, once on available data or every ``interval`` (``5 minutes``)."""
    writer = JOBS[job](JobInputs(spark, settings), open_job_store(spark, settings, job))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()
