"""Alerts for orders that are still undelivered after their estimated delivery date.

An order becomes overdue as time passes, not when a row arrives, so the job tracks an event-time
clock. Each export advances it based on its file name: a daily export to that day, and a monthly
export to the last day of the month. Each undelivered order is scheduled for the first export after
its estimated date and raises an alert once the clock reaches that export. Alerts therefore depend
only on the exports, not on micro-batch boundaries, and no batch has to scan the pending orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmart.concurrency import run_concurrently
from starmart.functions.casts import read_date
from starmart.operators.frames import named_columns
from starmart.operators.ranking import first_per_key
from starmart.plans.conformed import is_sold
from starmart.plans.schema import CALENDAR_SPAN
from starmart.sources.staging import (
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    SOURCE_FILE,
    filter_valid_keys,
    deduplication_order,
)
from starmart.sources.store import Snapshot, TableStore, Transaction
from starmart.streaming.sinks import KeyedTable
from starmart.streaming.state import create_stateful_store_writer

OVERDUE_SCHEDULE = KeyedTable("overdue_schedule", ORDERS.key)

_FILE_DATE_EXPR = (
    f"regexp_extract({SOURCE_FILE}, '[0-9]{{4}}-[0-9]{{2}}(-[0-9]{{2}})?', 0)"
)


def alert_overdue(orders: DataFrame, store: TableStore) -> DataStreamWriter:
    """Return a stream writer that maintains the schedule and clock read by :func:`overdue_alerts`.

    An export with no valid date in its name is treated as an initial load at the calendar's start.
    """
    export_date_expr = _covering_export_date(
        f"coalesce(try_cast({_FILE_DATE_EXPR} AS date), DATE '{CALENDAR_SPAN.first}')"
    )

    def process_batch(txn: Transaction, history: DataFrame) -> None:
        dated_history = history.selectExpr("*", f"{export_date_expr} AS exported_on")
        max_date_df = dated_history.selectExpr("string(max(exported_on)) AS day")
        latest_export, _ = run_concurrently(
            txn.spark,
            [
                max_date_df.first,
                lambda: OVERDUE_SCHEDULE.upsert(
                    txn, _build_overdue_schedule(dated_history)
                ),
            ],
        )
        txn.notes["clock"] = max(latest_export.day or "", txn.notes.get("clock", ""))

    return create_stateful_store_writer(
        filter_valid_keys(orders, ORDERS),
        ORDERS.key,
        store,
        "alert_overdue",
        process_batch,
    )


def overdue_alerts(stored: Snapshot) -> DataFrame:
    """Return one alert per order that was undelivered past its estimated date as of any export.

    An alert is ``open`` until the order is ``delivered`` or the alert is ``withdrawn`` because the
    order was canceled or its estimated date was moved into the future.
    """
    as_of_date = f"try_cast('{stored.notes.get('clock', '')}' AS date)"
    alerts = OVERDUE_SCHEDULE.read(stored).filter(f"raised_on <= {as_of_date}")
    return alerts.selectExpr(
        "order_id",
        "estimated_date",
        "raised_on",
        f"IF(open_from <= {as_of_date}, NULL, cleared_on) AS cleared_on",
        f"IF(open_from <= {as_of_date}, 'open', IF(delivered, 'delivered', 'withdrawn')) AS state",
    )


def _covering_export_date(date_expr: str) -> str:
    """Return SQL for the export date covering ``date_expr``, at the row's own export frequency."""
    return f"IF(length({_FILE_DATE_EXPR}) = 10, {date_expr}, last_day({date_expr}))"


def _build_overdue_schedule(history: DataFrame) -> DataFrame:
    """Return each order's first overdue date, latest cleared date and current state."""
    order_versions = first_per_key(
        history, ["order_id", "exported_on"], deduplication_order(ORDERS.attributes)
    )
    window_clause = "OVER (PARTITION BY order_id ORDER BY exported_on)"
    validity_intervals = order_versions.select(
        "order_id",
        "exported_on",
        SOURCE_FILE,
        *named_columns(
            sold=is_sold(),
            delivered=read_date(ORDER_TIMESTAMP_COLUMNS["delivered"]).isNotNull(),
            estimated_date=read_date(ORDER_TIMESTAMP_COLUMNS["estimated_delivery"]),
            replaced_on=f"lead(exported_on) {window_clause}",
        ),
    ).selectExpr(
        "*",
        f"""IF(sold AND NOT delivered AND estimated_date IS NOT NULL,
            greatest(exported_on, {_covering_export_date("estimated_date + 1")}), NULL) AS due_on""",
    )
    return validity_intervals.groupBy("order_id").agg(
        *named_columns(
            estimated_date="max_by(estimated_date, exported_on)",
            delivered="max_by(delivered, exported_on)",
            open_from="max_by(due_on, exported_on)",
            raised_on="min(due_on) FILTER (WHERE replaced_on IS NULL OR due_on < replaced_on)",
            cleared_on="max(replaced_on) FILTER (WHERE due_on < replaced_on)",
        )
    )
