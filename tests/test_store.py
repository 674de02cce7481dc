"""Test that transactions are atomic across tables and rewrite only the affected files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart import scratch
from starmart.errors import ConcurrentWrite, SettingsError, SourceError
from starmart.sources.store import TableStore
from tests.support import collect_sorted_rows

PRICES_SCHEMA = "id int, price int"


def test_writes_are_visible_to_readers_only_after_commit(store, table):
    with store.transaction() as txn:
        txn.replace("prices", table(PRICES_SCHEMA, [(1, 10)]))
    with store.transaction() as txn:
        txn.replace("prices", table(PRICES_SCHEMA, [(1, 11)]))
        assert collect_sorted_rows(txn.read("prices")) == [(1, 11)]
        assert collect_sorted_rows(store.read("prices")) == [(1, 10)]
    assert collect_sorted_rows(store.read("prices")) == [(1, 11)]
    assert collect_sorted_rows(store.snapshot(1).read("prices")) == [(1, 10)]


def test_failed_transaction_rolls_back_all_tables(store, table):
    with store.transaction() as txn:
        txn.replace("prices", table(PRICES_SCHEMA, [(1, 10)]))
    with pytest.raises(RuntimeError, match="stopped"), store.transaction() as txn:
        txn.append("prices", table(PRICES_SCHEMA, [(2, 20)]))
        txn.replace("other", table(PRICES_SCHEMA, [(3, 30)]))
        raise RuntimeError("stopped")
    assert collect_sorted_rows(store.read("prices")) == [(1, 10)]
    with pytest.raises(SourceError, match="no table other"):
        store.read("other")


def test_concurrent_write_rejects_later_commit(store, table):
    with pytest.raises(ConcurrentWrite), store.transaction() as slow_txn:
        slow_txn.replace("prices", table(PRICES_SCHEMA, [(1, 10)]))
        with store.transaction() as fast_txn:
            fast_txn.replace("prices", table(PRICES_SCHEMA, [(1, 99)]))
    assert collect_sorted_rows(store.read("prices")) == [(1, 99)]


def test_replace_keys_rewrites_only_files_with_matching_keys(store, table):
    with store.transaction() as txn:
        txn.append("prices", table(PRICES_SCHEMA, [(1, 10), (2, 20)]).coalesce(1))
        unaffected_files = txn.files("prices")
        txn.append(
            "prices",
            table(PRICES_SCHEMA, [(3, 30), (4, 40), (5, 50), (None, 0)]).coalesce(1),
        )
    with store.transaction() as txn:
        stale_keys_df = table("id int", [(3,), (4,)])
        txn.replace_keys(
            "prices", stale_keys_df, table(PRICES_SCHEMA, [(3, 31), (6, 60)])
        )
    assert collect_sorted_rows(store.read("prices")) == [
        (1, 10),
        (2, 20),
        (3, 31),
        (5, 50),
        (6, 60),
        (None, 0),
    ]
    assert set(store.snapshot(1).files("prices")) & set(txn.files("prices")) == set(
        unaffected_files
    )


def test_reads_exclude_removed_files_in_active_directory(store, table):
    with store.transaction() as txn:
        prices_df = table(PRICES_SCHEMA, [(1, 10), (2, 20), (3, 30)])
        txn.replace("prices", prices_df.repartitionByRange(3, "id"))
    for key in (1, 2):
        with store.transaction() as txn:
            txn.replace_keys(
                "prices",
                table("id int", [(key,)]),
                table(PRICES_SCHEMA, [(key + 4, 0)]),
            )
    with store.transaction() as txn:
        txn.replace_keys("prices", table("id int", [(5,)]), table(PRICES_SCHEMA, []))
    assert collect_sorted_rows(store.read("prices")) == [(3, 30), (6, 0)]


def test_replace_partitions_clears_partition_without_new_rows(store, table):
    with store.transaction() as txn:
        txn.replace(
            "prices",
            table(PRICES_SCHEMA, [(1, 10), (2, 20), (11, 30)]),
            partition_by="id",
        )
    with store.transaction() as txn:
        txn.replace_partitions(
            "prices", table(PRICES_SCHEMA, [(1, 19), (11, 39)]), [1, 2]
        )
    assert collect_sorted_rows(store.read("prices")) == [(1, 19), (11, 30)]


def test_insert_absent_does_not_update_existing_rows(store, table):
    for batch in ([(1, 10)], [(1, 99), (2, 20)], [(1, 99), (2, 20)]):
        with store.transaction() as txn:
            txn.insert_absent("prices", table(PRICES_SCHEMA, batch), ["id"])
    assert collect_sorted_rows(store.read("prices")) == [(1, 10), (2, 20)]


def test_compaction_merges_small_files_and_skips_large_files(store, table):
    rows = [(n, n) for n in range(5000)]
    with store.transaction() as txn:
        txn.append("prices", table(PRICES_SCHEMA, rows).coalesce(1))
        (large_file,) = txn.files("prices")
        txn.append("prices", table(PRICES_SCHEMA, rows[:4]).repartition(4))
        txn.create("empty", txn.schema("prices"))
        for name in txn.tables:
            txn.compact(name, small_bytes=10_000)
    assert len(txn.files("prices")) == 2 and large_file in txn.files("prices")
    assert collect_sorted_rows(store.read("prices")) == sorted(rows + rows[:4])


def test_compaction_skips_partition_with_single_small_file(store, table):
    with store.transaction() as txn:
        txn.replace(
            "prices", table(PRICES_SCHEMA, [(1, 10), (2, 20)]), partition_by="id"
        )
        initial_files = set(txn.files("prices"))
        txn.append("prices", table(PRICES_SCHEMA, [(2, 21)]))
        txn.compact("prices")
    (unchanged_file,) = initial_files.intersection(txn.files("prices"))
    assert "id=1" in unchanged_file and len(txn.files("prices")) == 2
    assert collect_sorted_rows(store.read("prices")) == [(1, 10), (2, 20), (2, 21)]


def test_temporary_folder_cleanup_preserves_shared_parent(spark):
    shared_dir = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    with scratch.temporary_folder(spark, "test") as temp_uri:
        temp_dir = Path(temp_uri.removeprefix("file:"))
        assert temp_dir.parent == shared_dir and temp_dir.exists()
    assert shared_dir.exists() and not temp_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_writer_deletes_only_files_it_wrote_and_replaced(spark, store, table):
    def create_months_df(*months):
        return table("id int, month int", [(month, month) for month in months])

    with store.transaction() as txn:
        txn.replace("t", create_months_df(9), "month")
    writer = TableStore(spark, store.root)
    with writer.transaction() as txn:
        txn.replace("t", create_months_df(1, 2), "month")
    with writer.transaction() as txn:
        txn.replace_partitions("t", create_months_df(2), [2])
    first_snapshot = store.snapshot(1)
    assert writer.free_replaced() == [
        f"{first_snapshot.folder('t')}/{first_snapshot.tables['t'].paths[0]}"
    ]
    assert collect_sorted_rows(first_snapshot.read("t")) == [(9, 9)]
    assert collect_sorted_rows(writer.read("t")) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(writer.snapshot().retained("t").select("id")) == [
        (1,),
        (2,),
        (9,),
    ]
