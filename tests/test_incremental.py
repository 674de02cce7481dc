"""Test that merges match a full rebuild, leave unaffected data untouched and are idempotent."""

from starmart.jobs import incremental
from tests.support import (
    get_final_plan,
    item,
    order,
    payment,
    collect_sorted_rows,
    corrupt_table_files,
)

NEW_MONTH = "2018-01"


def test_customer_merge_preserves_surrogate_keys_when_locations_change(staged, store):
    customers = [
        (f"c{n}", unique_id, city, "ST", "customers.csv")
        for n, (unique_id, city) in enumerate(
            [("bo", "x"), ("bo", "y"), ("cy", "x"), ("al", "z")]
        )
    ]
    orders = [order("o1", "c0"), order("o2", "c2"), order("o2", None, export=NEW_MONTH)]
    orders += [
        order("o3", "c1", purchased="2018-01-05", export=NEW_MONTH),
        order("o4", "c3", export=NEW_MONTH),
    ]
    staging = staged(raw_customers=customers, raw_orders=orders)
    incremental.start_customers(staging.before(NEW_MONTH), store)
    for expected_changes in ([(1, "updated"), (3, "inserted")], []):
        incremental.merge_customers(staging, staging.since(NEW_MONTH), store)
        customers_df = store.read("dim_customer").drop("customer_state")
        assert collect_sorted_rows(customers_df) == [
            (1, "bo", "y"),
            (2, "cy", "x"),
            (3, "al", "z"),
        ]
        changes_df = store.read("dim_customer_changes").select("customer_key", "action")
        assert collect_sorted_rows(changes_df) == expected_changes


def test_item_facts_are_inserted_updated_and_deleted(staged, store):
    orders = [
        order(order_id) for order_id in ("kept", "canceled", "erased", "repriced")
    ]
    orders += [
        order("canceled", status="canceled", export=NEW_MONTH),
        order("erased", None, export=NEW_MONTH),
    ]
    orders += [order("awaited", export=NEW_MONTH)]
    items = [
        item(order_id)
        for order_id in ("kept", "canceled", "erased", "repriced", "awaited")
    ]
    items += [item("repriced", price="9.00", export=NEW_MONTH)]
    staging = staged(raw_orders=orders, raw_order_items=items)
    first_run_changes = dict(
        awaited="inserted", canceled="updated", erased="deleted", repriced="updated"
    )
    rebuilt_rows = collect_sorted_rows(
        incremental.build_item_facts_with_business_keys(staging)
    )

    incremental.start_item_facts(staging.before(NEW_MONTH), store)
    for expected_changes in (first_run_changes, {}):
        incremental.merge_item_facts(staging, staging.since(NEW_MONTH), store)
        assert (
            collect_sorted_rows(store.read("item_facts").drop("month_key"))
            == rebuilt_rows
        )
        changes_df = store.read("item_facts_changes").select("order_id", "action")
        assert dict(collect_sorted_rows(changes_df)) == expected_changes


def test_with_last_action_labels_merged_facts_without_shuffle(staged, store, configure):
    orders = [order("kept"), order("repriced"), order("new", export=NEW_MONTH)]
    items = [
        item("kept"),
        item("repriced"),
        item("repriced", price="9.00", export=NEW_MONTH),
    ]
    items += [
        item("new", str(n**3 % 999_999_937), export=NEW_MONTH) for n in range(10_000)
    ]
    staging = staged(raw_orders=orders, raw_order_items=items)
    key_columns = ["order_id", "order_item_id"]
    incremental.start_item_facts(staging.before(NEW_MONTH), store)
    incremental.merge_item_facts(staging, staging.since(NEW_MONTH), store)
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    labelled_df = incremental.with_last_action(
        store.snapshot(), "item_facts", key_columns
    )
    assert "Exchange hashpartitioning" not in get_final_plan(labelled_df)
    actions = {"kept": "unchanged", "repriced": "updated", "new": "inserted"}
    expected = sorted(
        {(order_id, int(item_id), actions[order_id]) for order_id, item_id, *_ in items}
    )
    assert collect_sorted_rows(labelled_df.select(*key_columns, "action")) == expected

    with store.transaction() as txn:
        txn.compact("item_facts")
    compacted_df = incremental.with_last_action(
        store.snapshot(), "item_facts", key_columns
    )
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(labelled_df)


def test_corrected_payment_does_not_overwrite_existing_row(staged, store):
    new_payments = [
        payment("o1", value="99", export=NEW_MONTH),
        payment("o1", "02", value="5", export=NEW_MONTH),
    ]
    staging = staged(raw_order_payments=[payment("o1", value="7"), *new_payments])
    incremental.start_payments(staging.before(NEW_MONTH), store)
    for _ in range(2):
        incremental.insert_payments(staging.since(NEW_MONTH), store)
        payments_df = store.read("payments").select(
            "payment_sequential", "payment_value", "inserted"
        )
        assert collect_sorted_rows(payments_df) == [(1, 7, False), (2, 5, True)]


def test_reload_months_leaves_other_partitions_untouched(staged, store):
    orders = [
        order(f"o{month}", purchased=f"2017-{month}-01") for month in (10, 11, 12)
    ]
    orders += [order("o12", purchased="2017-11-30", export=NEW_MONTH)]
    items = [item("o10"), item("o11"), item("o12"), item("o10", "2", export=NEW_MONTH)]
    staging = staged(raw_orders=orders, raw_order_items=items)
    table_name = incremental.ITEM_FACTS
    incremental.start_item_facts(staging.before(NEW_MONTH), store)
    initial_files = set(store.snapshot().files(table_name))
    for _ in range(2):
        incremental.reload_months(staging, store, [201711, 201712])
        facts_df = store.read(table_name).select("order_id", "month_key")
        assert collect_sorted_rows(facts_df) == [
            ("o10", 201710),
            ("o11", 201711),
            ("o12", 201711),
        ]
        (untouched_file,) = initial_files.intersection(
            store.snapshot().files(table_name)
        )
        assert "month_key=201710" in untouched_file


def test_merge_does_not_read_or_rewrite_unaffected_partitions(staged, store):
    orders = [
        order(f"o{month}", purchased=f"2017-0{month}-01") for month in range(1, 7)
    ]
    updated_order = order("o1", purchased="2017-02-28", export=NEW_MONTH)
    staging = staged(
        raw_orders=[*orders, updated_order],
        raw_order_items=[item(row[0]) for row in orders],
    )
    incremental.start_item_facts(staging.before(NEW_MONTH), store)
    corrupted_files = corrupt_table_files(
        store.snapshot(), "item_facts", sparing="month_key=20170[12]"
    )
    incremental.merge_item_facts(staging, staging.since(NEW_MONTH), store)
    merged_df = (
        store.read("item_facts")
        .filter("month_key <= 201702")
        .select("order_id", "month_key")
    )
    assert collect_sorted_rows(merged_df) == [("o1", 201702), ("o2", 201702)]
    assert len(corrupted_files) == 4 and corrupted_files < set(
        store.snapshot().files("item_facts")
    )


def test_merge_compares_only_old_and_new_customers_of_changed_order(
    staged, store, monkeypatch
):
    original_classify = incremental.classify_changes
    compared_rows = []

    def classify_spy(target_df, source_df, keys):
        compared_rows.extend(
            collect_sorted_rows(df.select(*keys, "customer_city"))
            for df in (target_df, source_df)
        )
        return original_classify(target_df, source_df, keys)

    customer_cities = [
        ("al", "old"),
        ("al", "new"),
        ("bo", "x"),
        *((f"p{n}", "y") for n in range(9)),
    ]
    customers = [
        (f"c{n}", *row, "ST", "customers.csv") for n, row in enumerate(customer_cities)
    ]
    orders = [order(f"o{n}", f"c{n}", purchased=f"2017-03-{n + 10}") for n in range(12)]
    staging = staged(
        raw_customers=customers,
        raw_orders=[*orders, order("o1", "c2", export=NEW_MONTH)],
    )
    incremental.start_customers(staging.before(NEW_MONTH), store)
    monkeypatch.setattr(incremental, "classify_changes", classify_spy)
    incremental.merge_customers(staging, staging.since(NEW_MONTH), store)
    assert compared_rows == [[("al", "new"), ("bo", "x")], [("al", "old"), ("bo", "x")]]


def test_late_arriving_customer_is_merged(staged, store):
    customers = [("c1", "al", "x", "ST", "customers.csv")]
    staging = staged(
        raw_customers=[
            *customers,
            ("c2", "bo", "y", "ST", f"customers_{NEW_MONTH}.csv"),
        ]
    )
    incremental.start_customers(staged(raw_customers=customers), store)
    incremental.merge_customers(staging, staging.since(NEW_MONTH), store)
    assert collect_sorted_rows(store.read("dim_customer")) == [
        (1, "al", "x", "ST"),
        (2, "bo", "y", "ST"),
    ]
