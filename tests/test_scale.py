"""Test query plans for large, skewed tables using small inputs and lowered thresholds."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.jobs.models import build_models
from starmart.operators.joins import lookup
from starmart.operators.numbering import with_global_row_number
from starmart.operators.ranking import (
    DuplicateKeyHashes,
    first_per_key,
    mark_first_per_key,
)
from starmart.plans.queries import fact_order_items
from starmart.reports.queries import monthly_sales_change, weather_hourly_latest
from starmart.scratch import materialize
from starmart.streaming.sinks import create_store_writer
from tests.support import get_final_plan, item, order, collect_sorted_rows

ROWS = 60_000


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.minPartitionNum": "16",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, ROWS, numPartitions=16).selectExpr(
        "id % 2 * id AS key", "id AS value"
    )


def get_max_partition_size(df) -> int:
    """Return the row count of the largest partition.

    Collects full rows because counting in Spark would let column pruning drop most of their bytes.
    """
    arrow_table = df.withColumn("partition", F.spark_partition_id()).toArrow()
    return max(Counter(arrow_table["partition"].to_pylist()).values())


def test_lookup_splits_hot_key_unlike_plain_join(skewed):
    lookup_df = first_per_key(skewed, ["key"], ["value"]).toDF("key", "first_value")
    assert get_max_partition_size(skewed.join(lookup_df, "key")) > ROWS / 2
    assert get_max_partition_size(lookup(skewed, lookup_df, "key")) < ROWS / 8


def test_lookup_splits_hot_key_in_micro_batch(spark, skewed, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    max_partition_sizes = []
    skewed.write.parquet(input_dir)
    stream_df = spark.readStream.schema(skewed.schema).parquet(input_dir)
    keys_df = skewed[["key"]].distinct()

    def process_batch(_, batch_df) -> None:
        max_partition_sizes.append(
            get_max_partition_size(lookup(batch_df, keys_df, "key"))
        )

    create_store_writer(stream_df, store, "test", process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(max_partition_sizes) == 1 and max_partition_sizes[0] < ROWS / 4


def test_first_per_key_partially_deduplicates_before_shuffle(skewed):
    plan = get_final_plan(first_per_key(skewed, ["key"], ["value"]))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_deduplication_shuffles_only_rows_with_duplicate_keys(spark, monkeypatch):
    df = spark.range(0, 100, numPartitions=2).selectExpr(
        "nullif(id % 98, 0) AS key", "id"
    )
    duplicate_hashes = DuplicateKeyHashes.find(df, ["key"], materialize)
    expected = collect_sorted_rows(first_per_key(df, ["key"], ["id DESC"]))
    deduped_df = duplicate_hashes.first_per_key(df, ["id DESC"])
    assert (
        collect_sorted_rows(deduped_df) == expected
        and get_max_partition_size(deduped_df) == 48
    )

    monkeypatch.setattr("starmart.operators.ranking.MAX_BROADCAST_REPEATS", 1)
    deduped_df = duplicate_hashes.first_per_key(df, ["id DESC"])
    assert collect_sorted_rows(
        deduped_df
    ) == expected and "Broadcast" not in get_final_plan(deduped_df)


def test_mark_first_per_key_keeps_hot_key_distributed(skewed):
    flagged_df = mark_first_per_key(skewed, ["key"], ["value"], "first")
    assert get_max_partition_size(flagged_df.filter("NOT first")) < ROWS / 4


def test_global_row_number_distributes_duplicates_across_files(spark, skewed):
    numbered_df = with_global_row_number(skewed.select("key"), ["key"], "n")
    assert (
        max(spark.read.parquet(path).count() for path in numbered_df.inputFiles())
        < ROWS / 4
    )
    assert tuple(numbered_df.selectExpr("count(DISTINCT n)", "max(n)").first()) == (
        ROWS,
        ROWS,
    )


def test_duplicate_order_join_fanout_is_split_across_tasks(
    spark, staged, store, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    items = [item("o2"), *(item("o1", str(i)) for i in range(20))]
    orders = [order("o2"), *[order("o1")] * 6000]
    build_models(staged(raw_orders=orders, raw_order_items=items), store)
    files = store.read("fact_order_items").inputFiles()
    row_counts = [spark.read.parquet(path).count() for path in files]
    assert sum(row_counts) == 20 * 6000 + 1 and max(row_counts) < sum(row_counts) / 3


def test_fact_order_items_plan_avoids_broadcast_and_single_partition(
    spark, messy_tables
):
    plan = get_final_plan(fact_order_items(spark, messy_tables))
    assert not re.search("Broadcast|SinglePartition|Cartesian|Python", plan)


def test_monthly_sales_prunes_columns_and_parses_timestamp_once(spark, messy_tables):
    plan = get_final_plan(monthly_sales_change(spark, messy_tables))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "order_purchase_timestamp" in read_schemas
    assert not re.search(
        "order_approved_at|freight_value|customer_city|seller_state", read_schemas
    )
    assert plan.count("RLIKE(order_purchase_timestamp") == 1


def test_weather_json_is_parsed_once(spark, messy_tables):
    assert (
        get_final_plan(weather_hourly_latest(spark, messy_tables)).count("from_json(")
        == 1
    )
