"""Warehouse job: land the exports, then create, load and validate the star schema."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.casts import is_unparseable
from starmart.functions.measures import AMOUNT_TYPE, total
from starmart.jobs.landing import make_landing_step
from starmart.jobs.publishing import Audit
from starmart.jobs.runs import MAX_RETRIES, Run, Step, run_steps
from starmart.operators.frames import (
    create_literal_df,
    named_columns,
    union_all,
    observe_metrics,
)
from starmart.operators.series import build_calendar
from starmart.plans import dimensions, facts
from starmart.plans.conformed import get_current_lines, get_orders_with_person
from starmart.plans.mart import (
    ROWS_METADATA_KEY,
    STAGING_METADATA_KEY,
    Mart,
    StoredMart,
)
from starmart.plans.schema import (
    CALENDAR_SPAN,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    FACT_ITEMS,
    FACT_PAYMENTS,
    FACTS,
    MONTH_KEY,
    Dimension,
    Fact,
)
from starmart.quality.assertions import require_all_passed
from starmart.quality.profiles import (
    STATISTICS_SCHEMA,
    column_statistics,
    count_table_rows,
)
from starmart.quality.reconciliation import evaluate_quality_gate
from starmart.settings import Settings
from starmart.sources.catalog import register_views
from starmart.sources.staging import (
    CUSTOMERS,
    ITEMS,
    MASTER_SOURCES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    Source,
    Staging,
)
from starmart.sources.store import Snapshot, TableStore, Transaction

log = logging.getLogger(__name__)

LOAD_REPORT = "load_report"
STATISTICS = "column_statistics"

_LOAD_REPORT_SCHEMA = """source_name string, staged_rows bigint, loaded_rows bigint,
    dropped_rows bigint, unreadable_values bigint"""
_TARGETS = {
    CUSTOMERS: DIM_CUSTOMER,
    PRODUCTS: DIM_PRODUCT,
    SELLERS: DIM_SELLER,
    ITEMS: FACT_ITEMS,
    PAYMENTS: FACT_PAYMENTS,
}


def run_warehouse(
    spark: SparkSession,
    settings: Settings,
    start_at: str | None = None,
    audits: Sequence[Audit] = (),
) -> Run:
    """Run ``land``, ``schema``, ``load`` and ``validate``, optionally resuming from ``start_at``.

    Steps share state only through published tables, so each can start in a new Spark application.
    """
    store = TableStore(spark, settings.location("warehouse"))

    def load_warehouse() -> DataFrame:
        staging = Staging.open(spark, settings.location("staging"), verify=True)
        return summarize_star(
            rebuild(staging, store, audits, settings.catalog_database)
        )

    def validate_published() -> DataFrame:
        staging = Staging.open(spark, settings.location("staging"))
        return validate(staging, StoredMart(store.snapshot()))

    steps = [
        make_landing_step(spark, settings),
        Step("schema", partial(create_schema, store), MAX_RETRIES),
        Step("load", load_warehouse, MAX_RETRIES),
        Step("validate", validate_published),
    ]
    return run_steps(spark, settings, "warehouse", steps, start_at)


def create_schema(store: TableStore) -> None:
    """Create any missing dimension and fact tables as empty tables with their declared schemas."""
    with store.transaction() as txn:
        for dimension in DIMENSIONS:
            txn.create(dimension.name, dimension.schema)
        for fact in FACTS:
            txn.create(fact.name, fact.schema, MONTH_KEY)


def rebuild(
    staging: Staging,
    store: TableStore,
    audits: Sequence[Audit] = (),
    database: str | None = None,
) -> Snapshot:
    """Atomically replace all six tables, the load report and the fact column statistics.

    An initial scan of orders, items and payments collects metrics and finds duplicate keys, so only
    rows with those keys are shuffled for deduplication. Readers see the previous version until all
    tables are written and have passed the ``audits``. If ``database`` is given, the tables are then
    registered in that catalog database and analysed for the optimiser.
    """
    spark, metric_getters = staging.spark, {}

    def observe_source(source: Source, df: DataFrame) -> DataFrame:
        df, metric_getters[source] = observe_metrics(df, _staging_metrics(source))
        return df

    master_metrics_df = union_all(
        staging[source].agg(*_staging_metrics(source)) for source in MASTER_SOURCES
    )
    create_schema(store)
    with store.transaction() as txn:
        scanned_staging = staging.knowing(
            staging.changed(observe_source).find_repeats(txn.pin)
        )

        def load_customers() -> DataFrame:
            orders = txn.pin(get_orders_with_person(scanned_staging))
            _load_dimension(
                txn, DIM_CUSTOMER, dimensions.get_latest_person_locations(orders)
            )
            return orders

        orders, master_metrics, *_ = run_concurrently(
            spark,
            [
                load_customers,
                master_metrics_df.collect,
                lambda: _load_dimension(txn, DIM_PRODUCT, dimensions.products(staging)),
                lambda: _load_dimension(txn, DIM_SELLER, dimensions.sellers(staging)),
                lambda: txn.replace(
                    DIM_DATE.name,
                    build_calendar(spark, CALENDAR_SPAN).to(DIM_DATE.schema),
                ),
            ],
        )
        row_counts_df = count_table_rows(
            {ORDERS.name: orders} | {d.name: txn.read(d.name) for d in DIMENSIONS}
        )
        keyed_orders = txn.pin(facts.resolve_order_keys(orders, txn.read))
        fact_loads = [
            partial(_load_fact, txn, fact, scanned_staging, keyed_orders)
            for fact in FACTS
        ]
        row_counts, *statistics = run_concurrently(
            spark, [row_counts_df.collect, *fact_loads]
        )
        source_metrics = [
            *master_metrics,
            *(tuple(getter().values()) for getter in metric_getters.values()),
        ]
        report_writers = _prepare_load_reports(
            txn, source_metrics, dict(row_counts), sum(statistics, [])
        )
        run_concurrently(
            spark,
            [*report_writers, *(partial(audit, txn, staging) for audit in audits)],
        )
        txn.notes[STAGING_METADATA_KEY] = staging.location()
    snapshot = store.snapshot(txn.version)
    if database:
        register_views(
            snapshot, database, [table.name for table in (*DIMENSIONS, *FACTS)]
        )
    return snapshot


def _load_dimension(
    load: Transaction, dimension: Dimension, members: DataFrame
) -> None:
    keyed_members = dimensions.assign_surrogate_keys(members, dimension, load.scratch)
    load.replace(dimension.name, keyed_members.to(dimension.schema))


def _load_fact(
    load: Transaction, fact: Fact, staging: Staging, orders: DataFrame
) -> list[tuple]:
    """Write a fact table and return the column statistics collected during the write."""
    fact_df = facts.FACT_BUILDERS[fact](
        get_current_lines(staging, fact.source), orders, load.read
    )
    rebalanced_df = facts.rebalance_by_month(fact_df).to(fact.schema)
    rebalanced_df, get_statistics = observe_metrics(
        rebalanced_df, column_statistics(rebalanced_df)
    )
    load.replace(
        fact.name, facts.cluster_fact_rows(rebalanced_df, fact.cluster_by), MONTH_KEY
    )
    return [(fact.name, *column_stats) for column_stats in get_statistics().values()]


def _staging_metrics(source: Source) -> list[Column]:
    """Return expressions for a source's name, row count and number of unparseable values."""
    unparseable_counts = (
        F.count_if(is_unparseable(parser, c)) for c, parser in source.readers.items()
    )
    return named_columns(
        name=F.lit(source.name),
        rows="count(*)",
        unreadable=sum(unparseable_counts, F.lit(0)),
    )


def _prepare_load_reports(
    load: Transaction,
    source_metrics: list[tuple],
    row_counts: dict[str, int],
    statistics: list[tuple],
) -> list[Callable[[], DataFrame]]:
    """Record and log row counts, and return callables that write the two report tables."""
    row_counts = row_counts | {table: count for table, _, count, *_ in statistics}
    load.notes[ROWS_METADATA_KEY] = {
        table.name: row_counts[table.name] for table in (*DIMENSIONS, *FACTS)
    }
    loaded = row_counts | {
        source.name: row_counts[table.name] for source, table in _TARGETS.items()
    }
    report = [
        (name, staged, loaded[name], staged - loaded[name], invalid)
        for name, staged, invalid in source_metrics
    ]
    for row in report:
        log.info(
            "%s: %d rows staged, %d loaded, %d dropped, %d unreadable values", *row
        )
    tables = {
        LOAD_REPORT: create_literal_df(load.spark, report, _LOAD_REPORT_SCHEMA),
        STATISTICS: create_literal_df(
            load.spark, statistics, f"table_name string, {STATISTICS_SCHEMA}"
        ),
    }
    return [partial(load.replace, name, df.coalesce(1)) for name, df in tables.items()]


def validate(staging: Staging, mart: Mart) -> DataFrame:
    """Eagerly run the blocking quality checks. Return the results, or raise with them on failure."""
    checks = evaluate_quality_gate(staging, mart)
    results = checks.collect()
    for result in results:
        log.info("%s: expected %s, observed %s, passed: %s", *result)
    return require_all_passed(create_literal_df(staging.spark, results, checks.schema))


def summarize_star(snapshot: Snapshot) -> DataFrame:
    """Return each table's row count, plus the max key for dimensions and measure total for facts."""

    def summarize_table(
        name: str, max_key: str, measure_total: Column | str
    ) -> DataFrame:
        return snapshot.read(name).agg(
            *named_columns(
                table_name=F.lit(name),
                row_count="count(*)",
                max_key=f"bigint({max_key})",
                measure_total=measure_total,
            )
        )

    return union_all(
        [
            summarize_table(d.name, f"max({d.key})", f"NULL::{AMOUNT_TYPE}")
            for d in DIMENSIONS
        ]
        + [summarize_table(fact.name, "NULL", total(fact.measure)) for fact in FACTS]
    )
