"""Tests for auditing a loaded warehouse and refreshing its statistics."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import cli
from starmart.jobs import queries
from starmart.jobs.upkeep import refresh_statistics, run_audit
from starmart.jobs.warehouse import rebuild
from starmart.plans.schema import FACTS, MONTH_KEY
from starmart.quality.audit import audit_star
from starmart.settings import Settings
from tests.support import item, collect_sorted_rows, run_reference_query


def test_audit_passes_valid_warehouse_and_reports_each_corrupted_row(
    spark, staged, store, tmp_path
):
    settings = Settings(str(tmp_path), warehouse=store.root)
    rebuild(staged(), store)
    clean_run = run_audit(spark, settings)
    assert clean_run.succeeded and clean_run.report.isEmpty()

    # Inject corruption. The seller key changes in both fact and dimension, so it is not reported.
    with store.transaction() as txn:
        payments_df = txn.read("fact_payments").filter("order_id = 'o2'")
        txn.replace("fact_payments", payments_df.union(payments_df), MONTH_KEY)
        txn.replace("dim_product", txn.read("dim_product").filter("product_id = 'p1'"))
        overrides = {
            "price": F.expr("IF(order_item_id = 2, NULL, price)"),
            "seller_key": F.lit(7),
        }
        items_df = txn.read("fact_order_items").withColumns(overrides)
        txn.replace("fact_order_items", items_df, MONTH_KEY)
        txn.replace(
            "dim_seller", txn.read("dim_seller").withColumn("seller_key", F.lit(7))
        )
    run = run_audit(spark, settings)
    assert collect_sorted_rows(run.report) == [
        ("dim_product", "p2", 0, "missing", None),
        ("fact_order_items", "o1", 2, "changed", "price,product_id"),
        ("fact_payments", "o1", 1, "missing", None),
        ("fact_payments", "o2", 1, "surplus", None),
    ]
    assert (
        "stored_rows=2, expected_rows=2, stored_total=22.00, expected_total=28.50"
        in run.failure
    )
    assert len(run.attempts) == 1 and store.latest_version() == txn.version
    assert (
        cli.main(["audit", "--root", str(tmp_path), "--warehouse", store.root], spark)
        == 1
    )


def test_audit_handles_outlier_line_numbers_and_partly_corrupted_foreign_keys(
    staged, store
):
    items = [item("o1", str(line_number)) for line_number in (-700, 1, 2, 3, 900)]
    items += [item("o2", product="p2"), item("o2", "2", product="p9"), item("o9")]
    staging = staged(raw_order_items=[*items, item("o2", "3", seller=None)])
    rebuild(staging, store)
    # Inject corruption: one row gets another product's key, and one gets a null customer key.
    overrides = {
        "product_key": F.expr("IF(order_item_id = 900, 2, product_key)"),
        "customer_key": F.expr("IF(order_item_id = 3, NULL, customer_key)"),
    }
    with store.transaction() as txn:
        corrupted_df = txn.read("fact_order_items").withColumns(overrides)
        txn.replace("fact_order_items", corrupted_df, MONTH_KEY)
    findings_df, summaries = audit_star(store.snapshot(), staging)
    assert collect_sorted_rows(findings_df) == [
        ("fact_order_items", "o1", 3, "changed", "customer_unique_id"),
        ("fact_order_items", "o1", 900, "changed", "product_id"),
    ]
    assert ("fact_order_items", 2, 6, 6, 60, 60) in summaries


@pytest.mark.parametrize("command", ["audit", "statistics"])
def test_missing_warehouse_returns_missing_input_exit_code(spark, tmp_path, command):
    assert cli.main([command, "--root", str(tmp_path)], spark) == 2


@pytest.mark.parametrize("dataset", ["messy", "empty", "sf0.001"])
def test_fact_statistics_match_reference_query(spark, tables_named, dataset):
    folder = tables_named(dataset)
    column_stats = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.fact_statistics_refresh(spark, folder))
    }
    assert len(column_stats) == 20
    for fact in FACTS:
        expected = run_reference_query(folder, fact.name)
        rows = expected.fetchall()
        for index, column in enumerate(expected.columns):
            values = [row[index] for row in rows if row[index] is not None]
            numeric_values = [value for value in values if not isinstance(value, str)]
            *exact_stats, approx_distinct = column_stats[fact.name, column]
            min_value = min(numeric_values, default=None)
            max_value = max(numeric_values, default=None)
            assert exact_stats == [
                len(rows),
                len(rows) - len(values),
                min_value,
                max_value,
            ]
            assert approx_distinct == pytest.approx(
                len(set(values)), rel=0.2, abs=2 if values else 0
            )


def test_optimizer_uses_statistics_from_latest_load_only(
    spark, staged, store, configure
):
    configure({"spark.sql.cbo.enabled": "true"})
    refresh_statistics(rebuild(staged(), store), "refreshed")
    snapshot = rebuild(staged(raw_order_items=[item("o1", price="7.00")]), store)
    stats_df = queries.fact_statistics_refresh(spark, store.root, database="refreshed")
    expected_stats = ("fact_order_items", "price", 1, 0, Decimal(7), Decimal(7), 1)
    assert collect_sorted_rows(stats_df.filter("column_name = 'price'")) == [
        expected_stats
    ]
    assert (
        "rowCount=1)"
        in spark.sql("EXPLAIN COST TABLE refreshed.fact_order_items").first()[0]
    )
    catalog_tables = {
        table.name for table in spark.catalog.listTables("refreshed") if table.namespace
    }
    assert catalog_tables == {
        fact.name + suffix for fact in FACTS for suffix in ("", f"_v{snapshot.version}")
    }
    assert store.latest_version() == snapshot.version
