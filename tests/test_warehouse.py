"""End-to-end warehouse and model job tests, from CSV to published tables, including failures."""

from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starmart.errors import CheckFailed, SettingsError, SourceError
from starmart.jobs import models, publishing, queries, warehouse
from starmart.jobs.publishing import AUDITS
from starmart.jobs.runs import Step, read_run_history, run_steps
from starmart.plans import facts
from starmart.plans.schema import DIMENSIONS, FACT_PAYMENTS, FACTS, MONTH_KEY
from starmart.quality import queries as audits
from starmart.settings import Settings
from starmart.sources.staging import Staging
from starmart.sources.store import TableStore
from tests.support import (
    item,
    order,
    collect_sorted_rows,
    build_small_shop,
    write_exports,
    write_tables,
)

STAR_TABLES = (*DIMENSIONS, *FACTS)


def collect_star_tables(snapshot) -> dict[str, list]:
    return {
        table.name: collect_sorted_rows(snapshot.read(table.name))
        for table in STAR_TABLES
    }


def get_attempted_steps(run) -> list[str]:
    return [attempt["step"] for attempt in run.attempts]


@pytest.fixture
def shop(tmp_path):
    """Return a helper that exports a small shop dataset as CSV and returns job settings for it."""

    def export_shop(catalog_database=None, **overrides) -> Settings:
        exports_dir = write_exports(tmp_path / "exports", build_small_shop(**overrides))
        return Settings(
            str(tmp_path),
            exports_dir,
            catalog_database=catalog_database,
            retry_seconds=0,
        )

    return export_shop


def test_clean_data_is_loaded_validated_and_registered_in_catalog(spark, shop):
    settings = shop(catalog_database="clean_shop")
    run = warehouse.run_warehouse(spark, settings, audits=list(AUDITS.values()))
    assert run.succeeded and get_attempted_steps(run) == [
        "land",
        "schema",
        "load",
        "validate",
    ]
    assert [row.passed for row in run.report.collect()] == [True] * 5

    snapshot = TableStore(spark, settings.location("warehouse")).snapshot()
    assert [snapshot.schema(table.name) for table in STAR_TABLES] == [
        table.schema for table in STAR_TABLES
    ]
    assert collect_sorted_rows(snapshot.read("dim_customer")) == [
        (1, "ann", "south town", "ST")
    ]
    assert collect_sorted_rows(snapshot.read("dim_product")) == [
        (1, "p1", "velas", "candles", 226),
        (2, "p2", "unknown", "unknown", None),
    ]
    monthly_sales_df = spark.sql("""
        SELECT month, sum(price)
        FROM clean_shop.fact_order_items JOIN clean_shop.dim_date ON purchase_date_key = date_key
        GROUP BY month""")
    assert collect_sorted_rows(monthly_sales_df) == [
        (3, Decimal("15.50")),
        (4, Decimal("10.00")),
    ]
    payments_table = f"clean_shop.fact_payments_v{snapshot.version}"
    table_metadata = dict(
        row[:2] for row in spark.sql(f"DESCRIBE EXTENDED {payments_table}").collect()
    )
    assert table_metadata["Statistics"].endswith(" 2 rows")


def test_validation_detects_missing_row_and_restart_restores_it(spark, shop):
    settings = shop()
    staging_dir = settings.location("staging")
    warehouse_dir = settings.location("warehouse")
    warehouse.run_warehouse(spark, settings)
    store = TableStore(spark, warehouse_dir)
    original_tables = collect_star_tables(store.snapshot())
    with store.transaction() as txn:
        txn.replace("fact_payments", txn.read("fact_payments").limit(1), MONTH_KEY)

    failed_run = warehouse.run_warehouse(spark, settings, start_at="validate")
    assert get_attempted_steps(failed_run) == ["validate"]
    assert (
        failed_run.failure
        == "check_name=payment_rows, expected=2.000000, observed=1.000000"
    )
    standalone_report_df = queries.warehouse_validation_gate(
        spark, staging_dir, loaded=warehouse_dir
    )
    assert collect_sorted_rows(standalone_report_df) == collect_sorted_rows(
        failed_run.report
    )

    assert warehouse.run_warehouse(spark, settings, start_at="load").succeeded
    assert collect_star_tables(store.snapshot()) == original_tables
    history = read_run_history(spark, settings).orderBy("started_at").collect()
    assert [run.status for run in history] == ["succeeded", "failed", "succeeded"]


def test_audits_of_stored_builds_detect_missing_payment(spark, shop):
    settings = shop()
    staging_dir, warehouse_dir, models_dir = map(
        settings.location, ("staging", "warehouse", "models")
    )
    warehouse.run_warehouse(spark, settings)
    models.run_models(spark, settings, start_at="build")
    assert (
        collect_sorted_rows(
            audits.compare_payment_builds(spark, staging_dir, warehouse_dir, models_dir)
        )
        == []
    )
    with TableStore(spark, warehouse_dir).transaction() as txn:
        remaining_df = txn.read("fact_payments").filter("order_id = 'o1'")
        txn.replace("fact_payments", remaining_df, MONTH_KEY)

    for store_paths in (
        {"folder": warehouse_dir},
        {"folder": models_dir, "warehouse": warehouse_dir},
    ):
        unreconciled_df = audits.fact_reconciliation(spark, **store_paths).filter(
            "NOT reconciled"
        )
        assert collect_sorted_rows(unreconciled_df) == [
            ("main", "fact_payments", 2, 1, 0, 28.5, 17.5, False)
        ]
        missing_df = audits.compare_payment_builds(spark, **store_paths)
        assert collect_sorted_rows(
            missing_df.select("order_id", "main_count", "model_count")
        ) == [("o2", 0, 1)]
    mismatches_df = audits.volume_baseline_check(spark, warehouse_dir).filter(
        "NOT matches"
    )
    assert collect_sorted_rows(mismatches_df) == [("fact_payments", 2, 1, -50, False)]
    for compare_builds in (audits.compare_fact_builds, audits.compare_dimension_builds):
        assert (
            collect_sorted_rows(compare_builds(spark, warehouse_dir, models=models_dir))
            == []
        )
    assert collect_sorted_rows(audits.untranslated_products(spark, warehouse_dir)) == []


def test_rebuild_can_compute_fact_statistics_for_optimizer(spark, tables_named):
    queries.warehouse_rebuild(spark, tables_named("tiny"), database="analysed")
    price_stats = dict(
        spark.sql("DESCRIBE EXTENDED analysed.fact_order_items_v2 price").collect()
    )
    assert (price_stats["min"], price_stats["max"], price_stats["distinct_count"]) == (
        "5.50",
        "10.00",
        "2",
    )
    with pytest.raises(SettingsError, match="belongs to another store"):
        queries.warehouse_rebuild(spark, tables_named("tiny"), database="analysed")


def test_strict_rebuild_rejects_unparseable_values_and_models_reject_blanks(
    spark, staged, store
):
    blank_value_dir = staged(raw_orders=[order("o1", delivered="")]).folder
    queries.warehouse_rebuild(spark, blank_value_dir, store.root, strict=True)
    published_version = store.latest_version()
    with pytest.raises(
        PySparkException, match="unreadable value in order_delivered_customer_date"
    ):
        queries.model_tables_build(spark, blank_value_dir, strict=True)
    unparseable_value_dir = staged(raw_order_items=[item("o1", price="12,90")]).folder
    with pytest.raises(PySparkException, match="unreadable value in price: '12,90'"):
        queries.warehouse_rebuild(spark, unparseable_value_dir, store.root, strict=True)
    assert store.latest_version() == published_version


def test_failed_audit_preserves_previous_warehouse_version(staged, store, monkeypatch):
    original_tables = collect_star_tables(warehouse.rebuild(staged(), store))
    monkeypatch.setitem(
        facts.FACT_BUILDERS,
        FACT_PAYMENTS,
        lambda *args: facts.payment_fact(*args).limit(1),
    )
    updated_staging = staged(raw_sellers=[("s1", "east town", "ET", "sellers.csv")])
    with pytest.raises(
        CheckFailed, match="fact_payments holds 1 rows .* has 2 worth 28.50"
    ):
        warehouse.rebuild(updated_staging, store, [AUDITS["totals"]])
    assert collect_star_tables(store.snapshot()) == original_tables


def test_incomplete_version_is_written_but_not_published(staged, store):
    staging = staged()
    complete = publishing.build_payment_tables(staging)
    incomplete = complete | {
        "fact_payments": complete["fact_payments"].filter("order_id = 'o2'")
    }
    expected = publishing.compute_expected_totals(staging, FACT_PAYMENTS)
    attempts = [
        publishing.write_audit_publish(
            store, attempt_number, tables, FACT_PAYMENTS, expected
        )
        for attempt_number, tables in enumerate([incomplete, complete, incomplete], 1)
    ]
    assert attempts == [
        (1, 1, 11, False, None, None),
        (2, 2, Decimal("28.50"), True, 2, 2),
        (3, 1, 11, False, 2, 2),
    ]


def test_audits_reject_foreign_key_and_type_violations(staged, store):
    staging = staged(raw_orders=[order("o1", delivered="2099-12-31", estimated="soon")])
    snapshot = warehouse.rebuild(staging, store)
    with pytest.raises(
        CheckFailed, match="delivered_date_key, test=relationships, failures=2"
    ):
        AUDITS["constraints"](snapshot, staging)
    with pytest.raises(CheckFailed, match="order_estimated_delivery_date = 'soon'"):
        AUDITS["values"](snapshot, staging)


def test_load_reports_dropped_rows_unparseable_values_and_statistics(staged, store):
    items = [
        item("o1"),
        item("o1"),
        item("o1", "2", price="12,90"),
        item("lost"),
        item("o2", "x"),
    ]
    snapshot = warehouse.rebuild(staged(raw_order_items=items), store)
    report_df = snapshot.read(warehouse.LOAD_REPORT).filter(
        "source_name = 'order_items'"
    )
    assert collect_sorted_rows(report_df) == [("order_items", 5, 2, 3, 2)]
    price_stats_df = snapshot.read(warehouse.STATISTICS).filter("column_name = 'price'")
    assert collect_sorted_rows(price_stats_df) == [
        ("fact_order_items", "price", 2, 1, 1, "10.00", "10.00")
    ]


def test_source_missing_declared_column_raises(spark, tmp_path):
    folder = write_tables(tmp_path, **build_small_shop())
    sellers_path = tmp_path / "raw_sellers.parquet"
    pq.write_table(
        pq.read_table(sellers_path).drop_columns("seller_state"), sellers_path
    )
    with pytest.raises(SourceError, match="raw_sellers lacks .*seller_state"):
        Staging.open(spark, folder, verify=True)


def test_failed_model_skips_only_downstream_models(spark, shop):
    settings = shop(raw_category_translation=[("velas", "candles", "")] * 2)
    run = models.run_models(spark, settings)
    assert run.failure == "unique(dim_product.product_id): 1 failures"
    assert get_attempted_steps(run) == ["land", "build"]
    assert collect_sorted_rows(run.report) == [
        ("dim_customer", "passed", 1, 0),
        ("dim_date", "passed", 1461, 0),
        ("dim_product", "failed", 3, 1),
        ("dim_seller", "passed", 1, 0),
        ("fact_order_items", "skipped", None, None),
        ("fact_payments", "passed", 2, 0),
    ]
    assert TableStore(spark, settings.location("warehouse")).latest_version() == 0


def test_duplicate_order_violates_grain_of_both_fact_models(staged, store):
    with pytest.raises(
        CheckFailed, match=r"grain\(fact_order_items.*: 2 .*grain\(fact_payments"
    ):
        models.build_and_test(
            staged(raw_orders=[order("o1"), order("o1"), order("o2")]), store
        )


@pytest.mark.parametrize(("failures", "outcome"), [(2, "succeeded"), (3, "failed")])
def test_step_is_retried_up_to_retry_limit(spark, tmp_path, failures, outcome):
    settings = Settings(str(tmp_path), retry_seconds=0)
    call_counter = count(1)

    def flaky_step() -> None:
        if next(call_counter) <= failures:
            raise OSError("the store is not reachable")

    steps = [Step("flaky", flaky_step, retries=2), Step("after", lambda: None)]
    if outcome == "failed":
        with pytest.raises(OSError, match="not reachable"):
            run_steps(spark, settings, "job", steps)
    else:
        assert get_attempted_steps(run_steps(spark, settings, "job", steps)) == [
            "flaky"
        ] * 3 + ["after"]
    assert (
        next(call_counter) == 4
        and read_run_history(spark, settings).first().status == outcome
    )


def test_settings_use_session_config_unless_overridden(spark, configure):
    configure({"spark.starmart.root": "/data/", "spark.starmart.retry_seconds": "5"})
    settings = Settings.from_session(spark, models="/elsewhere")
    assert settings.location("staging") == "/data/staging"
    assert settings.location("models") == "/elsewhere"
    assert settings.retry_seconds == 5
    with pytest.raises(SettingsError, match="spark.starmart.exports"):
        settings.location("exports")
