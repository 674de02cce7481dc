"""Tests that incremental star schema updates match a full rebuild with stable surrogate keys."""

from dataclasses import replace
from pathlib import Path

import duckdb
import pytest

from starmart.crosscheck import sql
from starmart.errors import CheckFailed
from starmart.jobs import landing, queries, warehouse
from starmart.jobs.update import WarehouseUpdate, merge
from starmart.plans import facts
from starmart.plans.schema import DIMENSIONS, FACT_PAYMENTS, FACTS, MEMBER_DIMENSIONS
from starmart.quality.audit import audit_star
from starmart.settings import Settings
from starmart.sources.exports import read_exports_from_folder
from starmart.sources.staging import ALL_SOURCES, PRODUCTS, SELLERS, Staging
from starmart.sources.store import TableStore
from tests.support import (
    item,
    order,
    payment,
    collect_sorted_rows,
    build_small_shop,
    corrupt_table_files,
    write_exports,
)

MERGE_KEYS = {d.name: [d.business_id] for d in DIMENSIONS} | {
    f.name: f.source.key for f in FACTS
}


@pytest.fixture
def settings(tmp_path):
    (tmp_path / "exports").mkdir()
    return Settings(str(tmp_path), str(tmp_path / "exports"), retry_seconds=0)


def write_daily_exports(settings, day, **tables):
    write_exports(Path(settings.exports, day), tables)


def state(store):
    snapshot = store.snapshot()
    return {
        name: {
            tuple(row[c] for c in key): row.asDict()
            for row in snapshot.read(name).collect()
        }
        for name, key in MERGE_KEYS.items()
    }


def expected_merge_report(before, after):
    """Compute the expected merge report by diffing all rows before and after the merge."""
    measures = {fact.name: fact.measure for fact in FACTS}
    report_rows = []
    for name, new in sorted(after.items()):
        old, rows = before.get(name, {}), new.values()
        updated = sum(new[key] != old[key] for key in new.keys() & old.keys())
        key_sum = sum(row.get(d.key, 0) for row in rows for d in MEMBER_DIMENSIONS)
        measure_total = (
            sum(row[measures[name]] or 0 for row in rows) if name in measures else None
        )
        inserted = len(new.keys() - old.keys())
        deleted = len(old.keys() - new.keys())
        report_rows.append(
            (name, len(new), inserted, updated, deleted, key_sum, measure_total)
        )
    return report_rows


def expected_star_state(folder, cutoff, before):
    """Build the star schema in DuckDB from exports before ``cutoff``, reusing keys in ``before``."""
    conn = duckdb.connect()
    exports_query = f"FROM '{folder}/export_files.parquet' WHERE file_path < '{cutoff}'"
    conn.sql(f"CREATE VIEW export_files AS {exports_query}")
    for source in ALL_SOURCES:
        rows = f"FROM ({sql(source.table)})"
        if source in (PRODUCTS, SELLERS):
            order_by = ", ".join(
                f"{c} DESC" for c in ("_source_file", *source.attributes)
            )
            rows += f""" WHERE {source.id} IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY {source.id} ORDER BY {order_by}) = 1"""
        conn.sql(f"CREATE TABLE {source.table} AS {rows}")

    after = {}
    for name, key in MERGE_KEYS.items():
        relation = (
            conn.sql(sql(name))
            if name != "dim_date"
            else conn.sql("FROM range(1461) t(full_date)")
        )
        rows = [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]
        after[name] = {tuple(row[c] for c in key): row for row in rows}
    for dimension in MEMBER_DIMENSIONS:
        key, members, key_mapping = (
            dimension.key,
            dict(before.get(dimension.name, {})),
            {},
        )
        for business_key, row in sorted(after[dimension.name].items()):
            key_mapping[row[key]] = (
                members[business_key][key]
                if business_key in members
                else len(members) + 1
            )
            members[business_key] = row | {key: key_mapping[row[key]]}
        after[dimension.name] = members
        for row in (
            row for fact in FACTS for row in after[fact.name].values() if key in row
        ):
            row[key] = key_mapping[row[key]]
    return after


def test_merges_late_and_corrected_rows_with_stable_surrogate_keys(spark, settings):
    settings = replace(settings, catalog_database="kept_current")
    shop = build_small_shop()
    shop["raw_orders"] += [order("o3", "c3"), order("o4", "c4")]
    shop["raw_orders"] += [order("o5", purchased="2017-07-01")]
    shop["raw_customers"] += [("c4", "zoe", "old town", "OT", "")]
    shop["raw_order_items"] += [
        item("o3"),
        item("o4"),
        item("o9"),
        item("o5", product="p0"),
    ]
    shop["raw_order_items"] += [item("o1", "3", seller="s0")]
    write_daily_exports(settings, "2017-08-01", **shop)
    job = WarehouseUpdate(spark, settings)
    first_run = job.run()
    before = state(job.warehouse)
    assert not first_run.succeeded and first_run.report.count() == 5
    assert collect_sorted_rows(first_run.reports["merge"]) == expected_merge_report(
        {}, before
    )

    write_daily_exports(
        settings,
        "2017-09-01",
        raw_orders=[
            order("o9"),
            order("o2", "c2", purchased="2017-01-05"),
            order("o4", None),
        ],
        raw_order_payments=[payment("o1", value="18.00")],
        raw_customers=[("c3", "abe", "new town", "NT", "")],
        raw_products=[("p0", None, "1", "")],
        raw_sellers=[("s0", "east town", "ET", "")],
        raw_category_translation=[("velas", "tapers", "")],
    )
    second_run = job.run()
    after = state(job.warehouse)
    snapshot = job.warehouse.snapshot()
    assert collect_sorted_rows(second_run.reports["merge"]) == expected_merge_report(
        before, after
    )
    assert collect_sorted_rows(snapshot.read("dim_customer")) == [
        (1, "ann", "north town", "NT"),
        (2, "zoe", "old town", "OT"),
        (3, "abe", "new town", "NT"),
    ]
    findings_df, _ = audit_star(snapshot, Staging.open(spark, job.staging.root))
    assert collect_sorted_rows(findings_df) == [
        ("dim_customer", "zoe", 0, "surplus", None)
    ]
    for name in MERGE_KEYS:
        assert snapshot.retained(name).count() == len(after[name])
        assert collect_sorted_rows(
            spark.table(f"kept_current.{name}")
        ) == collect_sorted_rows(snapshot.read(name))


def test_new_job_skips_ingested_files_and_unaffected_partitions(spark, settings):
    write_daily_exports(settings, "2017-05-01", **build_small_shop())
    assert WarehouseUpdate(spark, settings).run().succeeded
    for file in Path(settings.exports).rglob("*.csv"):
        # Corrupt the file so that any attempt to re-read it fails.
        file.write_bytes(b"\xff")
    job = WarehouseUpdate(spark, settings)
    versions = job.staging.latest_version(), job.warehouse.latest_version()
    rerun = job.run()
    assert {row[2:5] for row in collect_sorted_rows(rerun.reports["merge"])} == {
        (0, 0, 0)
    }
    assert (job.staging.latest_version(), job.warehouse.latest_version()) == versions

    previous_snapshot = job.warehouse.snapshot()
    march_files = corrupt_table_files(
        previous_snapshot, "fact_order_items", sparing="month_key=201704"
    )
    write_daily_exports(settings, "2017-04-15", raw_order_items=[item("o2", "2")])
    landing.land_new_files(
        read_exports_from_folder(spark, settings.exports), job.staging
    )
    merge(job.staging, job.warehouse)
    snapshot = job.warehouse.snapshot()
    assert march_files and march_files < set(snapshot.files("fact_order_items"))
    assert snapshot.tables["fact_payments"] == previous_snapshot.tables["fact_payments"]
    assert snapshot.read("fact_order_items").filter("month_key = 201704").count() == 2


def test_failed_merge_leaves_tables_unchanged_and_completes_on_restart(
    spark, settings, monkeypatch
):
    job = WarehouseUpdate(spark, settings)
    assert job.run().succeeded
    initial_state = state(job.warehouse)
    assert [len(rows) for rows in initial_state.values()] == [1461, 0, 0, 0, 0, 0]

    def raise_disk_full(*_):
        raise OSError("the disk is full")

    write_daily_exports(settings, "2017-05-01", **build_small_shop())
    with monkeypatch.context() as patched, pytest.raises(OSError, match="full"):
        patched.setitem(facts.FACT_BUILDERS, FACT_PAYMENTS, raise_disk_full)
        job.run()
    assert state(job.warehouse) == initial_state
    restart = WarehouseUpdate(spark, settings).run(start_at="merge")
    assert restart.succeeded
    assert collect_sorted_rows(restart.reports["merge"]) == expected_merge_report(
        initial_state, state(job.warehouse)
    )


def test_incremental_update_continues_from_full_load(spark, settings):
    write_daily_exports(settings, "2017-05-01", **build_small_shop())
    warehouse.run_warehouse(spark, settings)
    write_daily_exports(settings, "2017-06-01", raw_order_items=[item("o2", "2")])
    job = WarehouseUpdate(spark, settings)
    before, run = state(job.warehouse), job.run()
    assert run.succeeded and job.staging.read("shop_order_items").count() == 4
    assert job.warehouse.snapshot().tables.keys() == MERGE_KEYS.keys()
    assert collect_sorted_rows(run.reports["merge"]) == expected_merge_report(
        before, state(job.warehouse)
    )


@pytest.mark.parametrize("dataset", ["messy", "sf0.01"])
def test_incremental_runs_match_reference_sql_and_full_load(
    spark, tables_named, store, tmp_path, dataset
):
    folder = tables_named(dataset)
    report_rows = queries.warehouse_incremental_run(
        spark, folder, target=str(tmp_path)
    ).collect()
    snapshot = TableStore(spark, str(tmp_path / "warehouse")).snapshot()
    landing.land(read_exports_from_folder(spark, folder), store)
    findings_df, _ = audit_star(snapshot, Staging.open(spark, store.root))
    assert findings_df.filter(
        "table_name <> 'dim_customer' OR finding <> 'surplus'"
    ).isEmpty()
    expected = {}
    for run_number, cutoff in enumerate(["2018-01", "2018-05", "~"], 1):
        before = expected
        expected = expected_star_state(folder, cutoff, expected)
        actual_report = sorted(
            row[1:] for row in report_rows if row.run_number == run_number
        )
        assert actual_report == expected_merge_report(before, expected)
    for name in MERGE_KEYS:
        table_report = [row for row in report_rows if row.table_name == name]
        assert [row.run_number for row in table_report] == [1, 2, 3]
        assert (
            sum(row.inserted - row.deleted for row in table_report)
            == snapshot.read(name).count()
        )


@pytest.mark.parametrize(
    "limit, broadcast", [("10MB", [True, False]), ("-1", [False, False])]
)
def test_update_broadcasts_only_small_tables(
    spark, settings, configure, monkeypatch, limit, broadcast
):
    def is_broadcast(row_count: int) -> bool:
        joined_df = spark.range(10**9).join(spark.range(row_count), "id")
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    def record_broadcasts(*_):
        observed.extend(map(is_broadcast, (1_000, 500_000)))
        raise CheckFailed("the joins have been seen")

    observed = []
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    monkeypatch.setattr("starmart.jobs.update.merge", record_broadcasts)
    WarehouseUpdate(spark, settings).run(start_at="merge")
    assert observed == broadcast
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == limit
    assert spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
