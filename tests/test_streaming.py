"""Streaming job tests with files arriving between runs: no data loss, duplicates or late drops."""

from datetime import date
from itertools import count
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from starmart.errors import SettingsError, SourceError
from starmart.jobs import weather
from starmart.operators.ranking import desc_nulls_last
from starmart.settings import Settings
from starmart.sources.staging import ORDERS
from starmart.sources.store import TableStore
from starmart.streaming import alerts, files, items, live, orders, queries, sinks
from starmart.streaming.backfill import backfill
from starmart.streaming.state import create_stateful_store_writer
from tests.support import (
    assert_same_rows,
    to_csv_text,
    item,
    order,
    payment,
    collect_sorted_rows,
    build_small_shop,
    corrupt_table_files,
    run_reference_query,
    build_weather_body,
    write_table,
    write_tables,
)


@pytest.fixture
def settings(tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    folders = {name: tmp_path / name for name in ("exports", "deliveries", "inbox")}
    for folder in folders.values():
        folder.mkdir()
    return Settings(
        str(tmp_path), **{name: str(folder) for name, folder in folders.items()}
    )


@pytest.fixture
def run(spark, settings):
    """Return a helper that writes rows to the inbox, runs a job and returns its store snapshot."""
    file_numbers = count()

    def run_job(job: str, **rows_by_table):
        for table, rows in rows_by_table.items():
            write_table(
                Path(settings.inbox, table, f"{next(file_numbers)}.parquet"),
                table,
                rows,
            )
        live.start(spark, settings, job).awaitTermination()
        return live.open_job_store(spark, settings, job).snapshot()

    return run_job


@pytest.fixture
def static_shop(settings):
    write_tables(Path(settings.location("staging")), **build_small_shop())


def crash_once(monkeypatch, after_publishing: bool) -> None:
    """Make the next transaction fail just before or just after it publishes its tables."""
    original_publish = TableStore._publish

    def failing_publish(store, transaction):
        monkeypatch.undo()
        if after_publishing:
            original_publish(store, transaction)
        raise OSError("the application was killed")

    monkeypatch.setattr(TableStore, "_publish", failing_publish)


def test_keyed_table_upsert_keeps_top_ranked_row_and_compacts_parts(store, table):
    rng, max_prices, seen_parts = Random(1), {}, set()
    prices = sinks.KeyedTable("prices", ["id"], desc_nulls_last("price"))
    for upsert_count in range(1, 8):
        batch = [(rng.randrange(12), rng.randrange(100)) for _ in range(8)]
        for key, price in batch:
            max_prices[key] = max(price, max_prices.get(key, 0))
        with store.transaction() as txn:
            prices.upsert(txn, table("id int, price int", batch))
        parts = set(txn.tables["prices"].paths)
        assert len(parts) == upsert_count.bit_count() and len(parts - seen_parts) == 1
        seen_parts |= parts
        assert collect_sorted_rows(prices.read(store.snapshot())) == sorted(
            max_prices.items()
        )


def test_older_export_does_not_overwrite_newer_export(run):
    newer_order = order(
        "o1", delivered="2017-04-09", estimated="2017-04-01", export="2017-04"
    )
    run("orders", raw_orders=[newer_order])
    snapshot = run(
        "orders", raw_orders=[order("o1", status="shipped"), order("o2"), order(None)]
    )
    states_df = orders.get_order_states(snapshot).select(
        "order_id", "order_status", "is_late"
    )
    assert collect_sorted_rows(states_df) == [
        ("o1", "delivered", True),
        ("o2", "delivered", None),
    ]
    assert run("orders").version == snapshot.version


@pytest.mark.usefixtures("static_shop")
@pytest.mark.parametrize("after_publishing", [False, True])
def test_invalid_rows_are_counted_and_quarantined_once_after_crash(
    run, monkeypatch, after_publishing
):
    run("item_quality", raw_order_items=[item("o1"), item("o1", "x", seller=None)])
    crash_once(monkeypatch, after_publishing)
    with pytest.raises(StreamingQueryException, match="killed"):
        run("item_quality", raw_order_items=[item("o2", price="$5")])
    snapshot = run("item_quality")
    assert collect_sorted_rows(
        snapshot.read(items.FAULT_COUNTS).drop("_source_file")
    ) == [(3, 1, 1, 0, 1, 2)]
    assert collect_sorted_rows(snapshot.read(items.QUARANTINE).select("order_id")) == [
        ("o1",),
        ("o2",),
    ]


def test_order_deduplication_state_survives_crash(run, monkeypatch):
    crash_once(monkeypatch, after_publishing=True)
    with pytest.raises(StreamingQueryException, match="killed"):
        run("daily_orders", raw_orders=[order("o1"), order("o1")])
    snapshot = run(
        "daily_orders", raw_orders=[order("o1", status="canceled"), order("o2")]
    )
    daily_counts_df = snapshot.read(orders.DAILY_ORDERS).select(
        "purchase_date", "order_count"
    )
    assert collect_sorted_rows(daily_counts_df) == [(date(2017, 3, 1), 2)]


@pytest.mark.usefixtures("static_shop")
def test_monthly_sales_apply_corrections_incrementally(run):
    def run_and_get_march_totals(*rows) -> tuple:
        snapshot = run("monthly_sales", raw_order_items=rows)
        [(_, *totals)] = collect_sorted_rows(snapshot.read(items.MONTHLY_SALES))
        return tuple(totals)

    assert run_and_get_march_totals(
        item("o1"), item("o1"), item("o1", "2", price="5")
    ) == (2, 15)
    corrected = item("o1", "01", price="7", export="2017-05")
    assert run_and_get_march_totals(corrected, item("o1", "2", price="5")) == (2, 12)
    assert run_and_get_march_totals(
        item("o1", price="99"), item("o1", "2", "gone", export="2017-05")
    ) == (1, 7)


def test_payments_match_orders_regardless_of_arrival_order(run):
    def run_and_get_matches(new_orders, new_payments) -> list[tuple]:
        snapshot = run(
            "payment_matches", raw_orders=new_orders, raw_order_payments=new_payments
        )
        return collect_sorted_rows(
            orders.payment_matches(snapshot).drop("order_status")
        )

    assert run_and_get_matches([order("a")], [payment("b", value="5")]) == [
        ("a", "order_only", 0, 0),
        ("b", "payment_only", 1, 5),
    ]
    corrected = [
        payment("b", value="4", export="2017-04"),
        payment("a", value="unreadable"),
    ]
    assert run_and_get_matches([order("b")], corrected) == [
        ("a", "matched", 1, 0),
        ("b", "matched", 1, 4),
    ]
    instalments = [payment("b", str(number), value="1") for number in range(-100, 200)]
    assert run_and_get_matches([], instalments)[1] == ("b", "matched", 300, 303)


@pytest.mark.usefixtures("static_shop")
def test_late_arriving_order_does_not_revert_customer_location(run):
    run("locations", raw_orders=[order("o2", "c2", purchased="2017-06-01")])
    snapshot = run(
        "locations", raw_orders=[order("o1", "c1"), order("o3", "c1", purchased=None)]
    )
    assert collect_sorted_rows(
        orders.LOCATIONS.read(snapshot).select("customer_city")
    ) == [("south town",)]


def test_alerts_are_raised_when_overdue_and_cleared_by_order_updates(run):
    def run_and_get_alerts(export_month: str, *rows) -> list[tuple]:
        snapshot = run(
            "overdue_alerts",
            raw_orders=[order(export_month, export=export_month), *rows],
        )
        return collect_sorted_rows(
            alerts.overdue_alerts(snapshot).drop("estimated_date")
        )

    due = {"estimated": "2017-03-31"}
    april = date(2017, 4, 30)
    may = date(2017, 5, 31)
    pending_orders = [
        order(name, **due)
        for name in ("arrives", "is canceled", "is postponed", "stays")
    ]
    no_alert_orders = [
        order("prompt", delivered="2017-03-09", **due),
        order("x", purchased="2099-01-01"),
    ]
    assert run_and_get_alerts("2017-03", *pending_orders, *no_alert_orders) == []
    assert run_and_get_alerts("2017-04") == [
        (row[0], april, None, "open") for row in pending_orders
    ]
    assert run_and_get_alerts(
        "2017-05",
        order("arrives", delivered="2017-05-20", export="2017-05", **due),
        order("comes late", export="2017-05", **due),
        order("is canceled", status="canceled", export="2017-05", **due),
        order("is postponed", estimated="2017-06-01", export="2017-05"),
        order("stays", delivered="2017-03-02", export="2017-02", **due),
    ) == [
        ("arrives", april, may, "delivered"),
        ("comes late", may, None, "open"),
        ("is canceled", april, may, "withdrawn"),
        ("is postponed", april, may, "withdrawn"),
        ("stays", april, None, "open"),
    ]
    assert ("is postponed", april, None, "open") in run_and_get_alerts("2017-06")


def test_alert_event_time_advances_per_export_within_batch(run):
    rows = [
        order(
            name,
            delivered=delivered,
            estimated="2017-03-10",
            export=delivered or "2017-03-01",
        )
        for name, delivery_date in {
            "late": "2017-03-14",
            "on time": "2017-03-10",
        }.items()
        for delivered in (None, delivery_date)
    ]
    alerts_df = alerts.overdue_alerts(run("overdue_alerts", raw_orders=rows))
    assert collect_sorted_rows(alerts_df) == [
        ("late", *(date(2017, 3, day) for day in (10, 11, 14)), "delivered")
    ]


def test_batch_includes_previous_state_only_for_its_own_keys(spark, settings, store):
    captured_batches = []

    def capture_batch(_, batch_df) -> None:
        captured_batches.append(
            collect_sorted_rows(batch_df.select("order_id", "order_status", "is_new"))
        )

    batches = [
        [order(f"o{n}") for n in range(500)],
        [order("o7", status="canceled")] * 9,
    ]
    for batch_id, rows in enumerate(batches):
        write_table(
            Path(settings.inbox, "raw_orders", f"{batch_id}.parquet"),
            "raw_orders",
            rows,
        )
        stream_df = live.JobInputs(spark, settings).rows(ORDERS)
        writer = create_stateful_store_writer(
            stream_df, ORDERS.key, store, "test", capture_batch
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert len(captured_batches[0]) == 500
    assert captured_batches[1:] == [
        [("o7", "canceled", True), ("o7", "delivered", False)]
    ]


@pytest.mark.usefixtures("static_shop")
@pytest.mark.parametrize(
    ("job", "kept"),
    [
        ("monthly_sales", items.CURRENT_ITEMS),
        ("payment_matches", orders.MATCHED_PARTS),
        ("overdue_alerts", alerts.OVERDUE_SCHEDULE),
    ],
)
def test_batch_does_not_read_stored_rows(run, job, kept):
    def process_export(export: str):
        row_builders = {
            "raw_orders": order,
            "raw_order_items": item,
            "raw_order_payments": payment,
        }
        return run(
            job,
            **{
                name: [build_row("o1", export=export)]
                for name, build_row in row_builders.items()
            },
        )

    process_export("2017-03")
    corrupted_files = corrupt_table_files(process_export("2017-04"), kept.name)
    assert corrupted_files and corrupted_files < set(
        process_export("2017-05").files(kept.name)
    )


@pytest.mark.usefixtures("static_shop")
def test_item_is_counted_after_order_is_staged_and_survives_crash(
    run, settings, monkeypatch
):
    def run_and_get_totals(**rows_by_table) -> list[tuple]:
        return collect_sorted_rows(
            run("monthly_sales", **rows_by_table)
            .read(items.MONTHLY_SALES)
            .drop("month")
        )

    assert run_and_get_totals(
        raw_order_items=[item("o1"), item("awaited", price="3")]
    ) == [(1, 10)]
    shop = build_small_shop(raw_orders=[order("o1"), order("awaited")])
    write_tables(Path(settings.location("staging")), **shop)
    assert run_and_get_totals() == [(2, 13)]
    crash_once(monkeypatch, after_publishing=False)
    with pytest.raises(StreamingQueryException, match="killed"):
        run_and_get_totals(
            raw_order_items=[item("awaited", price="4", export="2017-04")]
        )
    assert run_and_get_totals() == [(2, 14)]


def test_stream_error_lists_unreadable_files(run, settings):
    Path(settings.exports, "_extra.csv").write_text("id\n1\n")
    with pytest.raises(SourceError, match="rename _extra.csv"):
        run("exports")


def test_new_exports_evolve_schema_and_are_compacted(run, settings, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 2)
    for name, content in {
        "sellers.csv": "id\n1\n",
        "shop_sellers.csv": "zip,id\n007,2\n",
    }.items():
        Path(settings.exports, name).write_text(content)
        snapshot = run("exports")
    sellers_df = snapshot.read("shop_sellers").select("id", "zip", "_source_file")
    assert collect_sorted_rows(sellers_df) == [
        ("1", None, "sellers.csv"),
        ("2", "007", "shop_sellers.csv"),
    ]
    assert len(snapshot.files("shop_sellers")) == 1


def test_large_multiline_export_is_fully_ingested(run, settings):
    records = [(str(number), "two\nlines") for number in range(150_000)]
    Path(settings.exports, "notes.csv").write_bytes(
        to_csv_text(["id", "text"], records).encode()
    )
    assert collect_sorted_rows(
        run("exports").read("shop_notes").select("id", "text")
    ) == sorted(records)


def test_weather_files_populate_hourly_and_latest_tables(run, settings):
    hours = ["2017-10-02T00:00"]
    for day, body in enumerate(
        [build_weather_body(hours, [1]), build_weather_body(hours, [2]), "{"], 1
    ):
        Path(settings.deliveries, f"weather_bay_2017100{day}T000000Z.json").write_text(
            body
        )
    ingested = run("weather")
    latest = run("weather_latest")
    assert collect_sorted_rows(
        ingested.read(weather.HOURLY_TABLE).select("temperature_c")
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        ingested.read(weather.QUARANTINE_TABLE).select("body")
    ) == [("{",)]
    assert collect_sorted_rows(
        files.LATEST_READINGS.read(latest).select("temperature_c")
    ) == [(2,)]
    assert run("weather").version == ingested.version


@pytest.mark.parametrize(
    "name",
    [
        "stream_order_upsert",
        "stream_order_payment_match",
        "stream_monthly_sales",
        "stream_overdue_alerts",
        "stream_weather_ingest",
        "stream_weather_latest",
    ],
)
def test_results_are_independent_of_batching_and_arrival_order(
    spark, messy_tables, monkeypatch, name
):
    def backfill_out_of_order(job, tables, store, position=None):
        return backfill(job, tables, store, "hash(_metadata.row_index)", batches=4)

    monkeypatch.setattr(queries, "backfill", backfill_out_of_order)
    result_df = getattr(queries, name)(spark, messy_tables)
    assert_same_rows(
        collect_sorted_rows(result_df),
        run_reference_query(messy_tables, name).fetchall(),
    )


def test_live_job_resumes_from_backfill_and_second_backfill_fails(
    spark, run, settings, tmp_path
):
    history_dir = write_tables(tmp_path / "history", **build_small_shop())
    target = live.open_job_store(spark, settings, "orders").root
    queries.stream_order_upsert(spark, history_dir, target)
    snapshot = run("orders", raw_orders=[order("o3")])
    assert collect_sorted_rows(
        orders.get_order_states(snapshot).select("order_id")
    ) == [("o1",), ("o2",), ("o3",)]
    with pytest.raises(SettingsError, match="twice"):
        queries.stream_order_upsert(spark, history_dir, target)
