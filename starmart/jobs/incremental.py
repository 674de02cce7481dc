"""Incrementally load new exports into stored tables instead of rebuilding them.

Each merge runs in a single transaction. It also publishes ``<table>_changes``, a change log of the
inserted, updated and deleted rows, so downstream consumers do not need to diff table versions.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_key
from starmart.jobs.runs import MAX_RETRIES, Run, Step, run_steps
from starmart.operators.compare import classify_changes
from starmart.operators.frames import filter_partitions, named_columns, union_all
from starmart.operators.joins import lookup
from starmart.plans import dimensions
from starmart.plans.conformed import (
    get_lines_with_valid_references,
    get_current_lines,
    get_current_orders,
    get_orders_with_person,
    cast_orders,
    with_person,
)
from starmart.plans.facts import rebalance_by_month, cluster_fact_rows, with_date_keys
from starmart.plans.mart import StagedMart
from starmart.plans.schema import DATE_ROLES, DIM_CUSTOMER, MONTH_KEY, Dimension
from starmart.scratch import HIGH_COMPRESSION_CODEC, Materialiser, materialize
from starmart.settings import Settings
from starmart.sources.staging import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    SOURCE_FILE,
    Staging,
)
from starmart.sources.store import Snapshot, TableStore, Transaction

PAYMENT_LEDGER = "payments"
ITEM_FACTS = "item_facts"


def run_incremental_load(
    spark: SparkSession, settings: Settings, since: str | None = None
) -> Run:
    """Merge exports from ``since`` (YYYY-MM) onward, or run a full load if it is omitted."""
    staging = Staging.open(spark, settings.location("staging"))
    store = TableStore(spark, settings.location("increments"))
    if since:
        actions = {
            "payments": partial(insert_payments, staging.since(since), store),
            "customers": partial(merge_customers, staging, staging.since(since), store),
            "items": partial(merge_item_facts, staging, staging.since(since), store),
        }
    else:
        actions = {
            "payments": partial(start_payments, staging, store),
            "customers": partial(start_customers, staging, store),
            "items": partial(start_item_facts, staging, store),
        }
    steps = [Step(name, action, MAX_RETRIES) for name, action in actions.items()]
    return run_steps(spark, settings, "increment", steps)


def run_reload(spark: SparkSession, settings: Settings, months: Sequence[int]) -> Run:
    """Rebuild the given purchase month partitions (YYYYMM) of the item fact table."""
    staging = Staging.open(spark, settings.location("staging"))
    store = TableStore(spark, settings.location("increments"))
    step = Step("months", partial(reload_months, staging, store, months), MAX_RETRIES)
    return run_steps(spark, settings, "reload", [step])


def _build_payment_ledger(staging: Staging, inserted: bool) -> DataFrame:
    return get_current_lines(staging, PAYMENTS).selectExpr(
        *PAYMENTS.key,
        "payment_type",
        "payment_value",
        f"{SOURCE_FILE} AS source_file",
        f"{inserted} AS inserted",
    )


def start_payments(staging: Staging, store: TableStore) -> None:
    """Overwrite the payment ledger with the current payments."""
    with store.transaction() as txn:
        txn.replace(PAYMENT_LEDGER, _build_payment_ledger(staging, inserted=False))


def insert_payments(batch: Staging, store: TableStore) -> None:
    """Insert batch payments with new keys, flagged ``inserted``. Existing rows never change."""
    with store.transaction() as txn:
        txn.insert_absent(
            PAYMENT_LEDGER, _build_payment_ledger(batch, inserted=True), PAYMENTS.key
        )


def start_customers(staging: Staging, store: TableStore) -> None:
    """Overwrite the customer dimension, assigning surrogate keys starting at 1."""
    with store.transaction() as txn:
        txn.replace(
            DIM_CUSTOMER.name,
            dimensions.assign_surrogate_keys(dimensions.persons(staging), DIM_CUSTOMER),
        )


def merge_customers(staging: Staging, batch: Staging, store: TableStore) -> None:
    """Upsert customers, overwriting changed locations. Never changes keys or deletes rows."""
    with store.transaction() as txn:
        changes = detect_dimension_changes(
            txn, DIM_CUSTOMER, *get_affected_customers(txn, staging, batch)
        )
        _merge_changes(txn, DIM_CUSTOMER.name, changes, [DIM_CUSTOMER.business_id])


def get_affected_customers(
    txn: Transaction, staging: Staging, batch: Staging
) -> tuple[DataFrame, DataFrame]:
    """Return the dimension rows that ``batch`` may change, and their business ids.

    ``batch`` is the new part of ``staging``. It affects every person currently or previously linked
    to one of its orders or customers. A correction can make an older order a person's latest again,
    so all orders of the affected persons are resolved. As long as their ids are few enough to
    broadcast, no other person's rows are shuffled.
    """

    def get_related_ids(
        rows: DataFrame, join_keys: DataFrame, id_column: str
    ) -> DataFrame:
        matched = lookup(rows, join_keys, join_keys.columns, "left_semi")
        return txn.pin(matched.select(id_column).distinct())

    person_id_column = DIM_CUSTOMER.business_id
    batch_order_ids = txn.pin(batch[ORDERS].select("order_id").distinct())
    order_customer_ids = get_related_ids(
        staging[ORDERS], batch_order_ids, "customer_id"
    )
    person_ids = get_related_ids(
        staging[CUSTOMERS],
        order_customer_ids.union(batch.ids(CUSTOMERS)),
        person_id_column,
    )
    customer_ids = get_related_ids(staging[CUSTOMERS], person_ids, "customer_id")
    affected_staging = staging.of_orders(
        get_related_ids(staging[ORDERS], customer_ids, "order_id")
    )
    customers = staging.of_customers(customer_ids).current(CUSTOMERS)
    orders = with_person(get_current_orders(affected_staging, ["purchase"]), customers)
    return (
        dimensions.get_latest_person_locations(
            lookup(orders, person_ids, person_id_column, "left_semi")
        ),
        person_ids,
    )


def detect_dimension_changes(
    txn: Transaction,
    dimension: Dimension,
    members: DataFrame,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Return the new or changed ``members``, each with a surrogate key and an ``action``.

    Existing members keep their key, and new ones continue the sequence by ascending business id.
    If the ``ids`` of all ``members`` are given, only stored rows with those ids are compared.
    """
    key = dimension.key
    business_id = [dimension.business_id]
    stored = txn.read(dimension.name)
    candidates = (
        stored if ids is None else lookup(stored, ids, business_id, "left_semi")
    )
    classified = classify_changes(candidates, members, business_id)
    changes = txn.pin(classified.filter("action IN ('inserted', 'updated')"))
    new_members = changes.filter("action = 'inserted'").drop(key)
    keyed_members = dimensions.assign_surrogate_keys(
        new_members, dimension, txn.scratch
    )
    max_key = stored.selectExpr(f"coalesce(max({key}), 0)").scalar()
    inserts = keyed_members.withColumn(key, F.col(key) + max_key)
    return inserts.unionByName(changes.filter("action = 'updated'"))


def build_item_facts_with_business_keys(
    staging: Staging, materializer: Materialiser | None = None
) -> DataFrame:
    """Build item facts with business ids, since later loads would shift gapless surrogate keys.

    With a ``materializer``, duplicate keys and unmatched ids are identified first. This requires
    extra scans of ``staging``, but most items are then shuffled only once.
    """
    id_columns = [*ITEMS.key, "customer_unique_id", "product_id", "seller_id"]
    date_columns = [f"{role}_date" for role in DATE_ROLES]
    value_columns = ["order_status", "price", "freight_value"]
    if materializer is None:
        return with_date_keys(
            StagedMart(staging).items(*id_columns, *date_columns, *value_columns)
        )
    staging = staging.knowing(staging.find_repeats(materializer, [ORDERS, ITEMS]))
    items = lookup(
        get_lines_with_valid_references(staging, ITEMS, materializer),
        get_orders_with_person(staging),
        "order_id",
    )
    return with_date_keys(items.select(*id_columns, *date_columns, *value_columns))


def _apply_fact_layout(rows: DataFrame) -> DataFrame:
    return cluster_fact_rows(rebalance_by_month(rows), ["purchase_date_key"])


def get_purchase_months(staging: Staging) -> DataFrame:
    """Return the ``order_id`` and purchase month of every staged order row."""
    orders = with_date_keys(cast_orders(staging[ORDERS], ["purchase"]))
    return orders.select("order_id", month_key("purchase_date_key").alias(MONTH_KEY))


def start_item_facts(staging: Staging, store: TableStore) -> None:
    """Overwrite the item fact table, partitioned by purchase month."""
    with store.transaction() as txn:
        facts = build_item_facts_with_business_keys(staging, txn.pin)
        txn.replace(ITEM_FACTS, _apply_fact_layout(facts), MONTH_KEY)


def merge_item_facts(staging: Staging, batch: Staging, store: TableStore) -> None:
    """Merge ``batch``, the new part of ``staging``, so the fact table matches a full rebuild.

    Only orders referenced by the batch are rebuilt. This covers items of late-arriving orders,
    stored items of changed orders, and facts that no longer qualify. Customers, products and
    sellers are assumed unchanged. Only the current and previous month partitions of those orders
    are read, and only files with a changed row are rewritten. A row that moves between months is
    logged with its previous month.
    """
    with store.transaction() as txn:
        batch_orders = txn.pin(_get_batch_orders(staging, batch))
        order_history = staging.of_orders(
            txn.pin(batch_orders.filter("is_revisited").select("order_id"))
        )
        # Batch rows of previously seen orders appear in both inputs and are deduplicated later.
        rows_by_source = {
            s: batch[s].unionByName(txn.pin(order_history[s])) for s in (ORDERS, ITEMS)
        }
        affected_staging = staging.changed(
            lambda source, _: rows_by_source[source], list(rows_by_source)
        )
        partitions = filter_partitions(
            txn.read(ITEM_FACTS), get_purchase_months(affected_staging).drop("order_id")
        )
        stored_order_ids = lookup(
            partitions[["order_id"]],
            batch_orders[["order_id"]],
            "order_id",
            "left_semi",
        )
        stored = lookup(
            partitions, txn.pin(stored_order_ids.distinct()), "order_id", "left_semi"
        )
        classified = classify_changes(
            stored,
            build_item_facts_with_business_keys(affected_staging, txn.pin),
            ITEMS.key,
        )
        changes = classified.filter("action <> 'unchanged'")
        _merge_changes(
            txn, ITEM_FACTS, changes, [*ITEMS.key, MONTH_KEY], _apply_fact_layout
        )


def _get_batch_orders(staging: Staging, batch: Staging) -> DataFrame:
    """Return each ``order_id`` in the batch, flagged ``is_revisited`` if it also has earlier rows.

    Only the flagged orders need a lookup across all of staging, and they are often few enough to
    broadcast even when the whole batch is not.
    """
    weighted_ids = union_all(
        dataset[source].selectExpr("order_id", f"{weight} AS weight")
        for dataset, weight in ((staging, 1), (batch, -1))
        for source in (ORDERS, ITEMS)
    )
    aggregations = named_columns(
        in_batch="min(weight) < 0", is_revisited="sum(weight) > 0"
    )
    return (
        weighted_ids.groupBy("order_id")
        .agg(*aggregations)
        .filter("in_batch")
        .drop("in_batch")
    )


def _merge_changes(
    txn: Transaction,
    table: str,
    changes: DataFrame,
    stored_at: Sequence[str],
    apply_layout: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    change_log = txn.replace(f"{table}_changes", changes)
    stale_keys = txn.pin(change_log.filter("action <> 'inserted'").select(*stored_at))
    txn.replace_keys(
        table, stale_keys, apply_layout(change_log.filter("action <> 'deleted'"))
    )
    txn.notes[f"{table}_merged"] = txn.version


def with_last_action(stored: Snapshot, table: str, keys: Sequence[str]) -> DataFrame:
    """Return a table with each row's action in the last merge: inserted, updated or unchanged.

    In the version published by the merge, the table's latest load contains exactly the inserted and
    updated rows, so only the updated keys are joined, and only against that load.
    """
    rows = stored.read(table)
    actions = stored.read(f"{table}_changes").select(*keys, "action")

    def with_action(
        df: DataFrame, key_actions: DataFrame, default_action: str
    ) -> DataFrame:
        return df.join(key_actions, list(keys), "left").selectExpr(
            *rows.columns, f"coalesce(action, '{default_action}') AS action"
        )

    if stored.notes.get(f"{table}_merged") != stored.version:
        return with_action(rows, actions, "unchanged")
    entry = stored.tables[table]
    unchanged_snapshot = replace(
        stored, tables={table: replace(entry, paths=entry.paths[:-1])}
    )
    updates = materialize(
        actions.filter("action = 'updated'"), codec=HIGH_COMPRESSION_CODEC
    )
    changed_rows = with_action(
        stored.added_since(unchanged_snapshot).read(table), updates, "inserted"
    )
    return changed_rows.unionByName(
        unchanged_snapshot.read(table).selectExpr("*", "'unchanged' AS action")
    )


def reload_months(staging: Staging, store: TableStore, months: Sequence[int]) -> None:
    """Rebuild the given purchase month partitions (YYYYMM), leaving all other files untouched.

    Only orders with at least one staged row in these months are resolved and joined.
    """
    order_ids = (
        get_purchase_months(staging)
        .filter(F.col(MONTH_KEY).isin(*months))
        .drop(MONTH_KEY)
    )
    with store.transaction() as txn:
        affected_staging = staging.of_orders(txn.pin(order_ids.distinct()))
        facts = build_item_facts_with_business_keys(affected_staging)
        txn.replace_partitions(ITEM_FACTS, _apply_fact_layout(facts), months)
