"""Test the generic operators against plain Python equivalents on small random tables."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from starmart.errors import CheckFailed
from starmart.functions.dates import DateRange
from starmart.operators.allocation import allocate
from starmart.operators.compare import (
    classify_changes,
    compare_row_counts,
    symmetric_difference,
)
from starmart.operators.history import build_scd2_versions
from starmart.operators.joins import drill_across, lookup
from starmart.operators.keys import hash_key, require_unique_keys, with_sequential_key
from starmart.operators.numbering import with_global_row_number
from starmart.operators.ranking import (
    first_per_key,
    desc_nulls_last,
    mark_first_per_key,
    top_k_per_group,
)
from starmart.operators.series import build_calendar, fill_missing_months
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_sequential_keys_follow_code_point_order_with_nulls_last(table):
    ids = [
        "",
        "10",
        "9",
        "A",
        "a",
        "a ",
        "～",
        "\U0001f600",
        *(f"z{n:03}" for n in range(200)),
    ]
    shuffled_ids = Random(1).sample([*ids, None], len(ids) + 1)
    keyed_df = with_sequential_key(table("id string", zip(shuffled_ids)), "id", "key")
    assert collect_sorted_rows(keyed_df) == list(enumerate([*sorted(ids), None], 1))


def test_global_row_number_is_gapless_with_many_duplicates(table):
    values = [5] * 300 + list(range(10))
    numbered_df = with_global_row_number(
        table("value int", zip(values)), ["value"], "n"
    )
    assert collect_sorted_rows(numbered_df) == list(enumerate(sorted(values), 1))


def test_running_totals_carry_across_partitions(table):
    rng = Random(2)
    amounts = [
        rng.choice([None, Decimal(rng.randint(-999, 999)) / 100]) for _ in range(300)
    ]
    df = table("place int, amount decimal(20, 2)", enumerate(amounts))
    numbered_df = with_global_row_number(
        df, ["place"], "n", running_totals={"so_far": "amount"}
    )
    expected = accumulate(amount or 0 for amount in amounts)
    assert collect_sorted_rows(numbered_df.select("n", "so_far")) == list(
        enumerate(expected, 1)
    )


def test_hash_key_distinguishes_null_positions(table):
    pairs_df = table(
        "a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    require_unique_keys(pairs_df.withColumn("key", hash_key("a", "b")), "key")
    with pytest.raises(CheckFailed, match="same key"):
        require_unique_keys(pairs_df.withColumn("key", F.xxhash64("a", "b")), "key")


def test_first_per_key_and_mark_first_per_key_select_same_rows(table):
    rng = Random(3)
    keys = rng.choices(["hot", "a", "b", None], weights=[9, 1, 1, 1], k=200)
    rows = [(key, rng.choice([1, 2, None])) for key in keys]
    max_by_key = {
        key: max((v for k, v in rows if k == key), key=lambda v: v or 0)
        for key, _ in rows
    }
    df = table("key string, value int", rows)
    order_by = desc_nulls_last("value")
    flagged_df = mark_first_per_key(df, ["key"], order_by, "first")
    assert collect_sorted_rows(first_per_key(df, ["key"], order_by)) == sort_rows(
        max_by_key.items()
    )
    assert collect_sorted_rows(flagged_df.filter("first").drop("first")) == sort_rows(
        max_by_key.items()
    )
    assert collect_sorted_rows(flagged_df.drop("first")) == sort_rows(rows)


def test_top_k_per_group_keeps_all_ties(table):
    sales_df = table("year int, sales int", [(1, 9), (1, 8), (1, 8), (1, 7), (2, 1)])
    top_df = top_k_per_group(sales_df, ["year"], "sales", 2)
    assert collect_sorted_rows(top_df) == [(1, 8, 2), (1, 8, 2), (1, 9, 1), (2, 1, 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(table, how):
    df = table(
        "key string, line int", [("a", 1), ("a", 2), ("", 3), (None, 4), ("c", 5)]
    )
    lookup_df = table(
        "key string, name string", [("a", "x"), ("a", "y"), ("", "z"), (None, "w")]
    )
    assert collect_sorted_rows(
        lookup(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_drill_across_fills_missing_measures_with_zero(table):
    billed_df = table("order_id string, billed int", [("a", 5), ("b", 7)])
    paid_df = table("order_id string, paid int", [("b", 7), ("c", 1)])
    combined_df = drill_across([billed_df, paid_df], "order_id")
    assert collect_sorted_rows(combined_df) == [("a", 5, 0), ("b", 7, 7), ("c", 0, 1)]


def test_comparison_is_null_safe_and_ignores_excluded_columns(table):
    left_df = table("key int, city string", [(1, "x"), (2, "x"), (3, None), (4, "l")])
    right_df = table("key int, city string", [(7, "x"), (8, None), (9, "r")])
    counts_df = compare_row_counts(left_df, right_df, exclude=["key"])
    assert collect_sorted_rows(counts_df) == [
        ("l", 1, 0),
        ("r", 0, 1),
        ("x", 2, 1),
        (None, 1, 1),
    ]
    diff_df = symmetric_difference(left_df, right_df, exclude=["key"])
    assert collect_sorted_rows(diff_df) == [("left_only", "l"), ("right_only", "r")]


def test_classify_changes_labels_rows_and_preserves_surrogate_keys(table):
    existing_rows = [(1, "a", None), (2, "b", "x"), (3, "c", "x")]
    target_df = table("key int, id string, city string", existing_rows)
    source_df = table("id string, city string", [("a", None), ("b", None), ("d", None)])
    assert collect_sorted_rows(classify_changes(target_df, source_df, ["id"])) == [
        (1, "a", None, "unchanged"),
        (2, "b", None, "updated"),
        (3, "c", None, "deleted"),
        (None, "d", None, "inserted"),
    ]


def test_calendar_matches_python_date_attributes(spark):
    def build_expected_row(day: date) -> tuple:
        date_parts = (day.year, (day.month + 2) // 3, day.month, day.day)
        _, week, weekday = day.isocalendar()
        return (
            int(f"{day:%Y%m%d}"),
            day,
            *date_parts,
            week,
            weekday,
            f"{day:%A}",
            weekday > 5,
        )

    start_date = date(2016, 1, 1)
    calendar_df = build_calendar(spark, DateRange(start_date, date(2019, 12, 31)))
    assert collect_sorted_rows(calendar_df) == [
        build_expected_row(start_date + timedelta(n)) for n in range(1461)
    ]


def test_missing_months_are_filled_with_zero(table):
    months = [date(2017, month, 1) for month in (1, 2, 3)]
    totals_df = table("month date, sales int", [(months[0], 4), (months[2], 6)])
    filled_df = fill_missing_months(
        totals_df, "sales", DateRange(months[0], date(2017, 3, 31))
    )
    assert collect_sorted_rows(filled_df) == [
        (months[0], 4, None),
        (months[1], 0, 4),
        (months[2], 6, 0),
    ]


def test_scd2_versions_span_day_boundaries(table):
    rng, start = Random(4), datetime(2017, 10, 13)
    observations = sorted(
        (person, start + timedelta(hours=hour), rng.choice(["x", "x", "x", "y", None]))
        for person, count in {"busy": 150, "calm": 12, "once": 1}.items()
        for hour in rng.sample(range(24 * 20), count)
    )
    expected = []
    for person, person_rows in groupby(observations, lambda row: row[0]):
        changes = [next(run) for _, run in groupby(person_rows, lambda row: row[2])]
        end_times = [valid_from for _, valid_from, _ in changes[1:]] + [None]
        for version, ((_, valid_from, city), valid_to) in enumerate(
            zip(changes, end_times, strict=True), 1
        ):
            expected.append(
                (person, version, city, valid_from, valid_to, valid_to is None)
            )
    observations_df = table(
        "person string, seen timestamp_ntz, city string", observations
    )
    assert (
        collect_sorted_rows(
            build_scd2_versions(observations_df, "person", "seen", ["city"])
        )
        == expected
    )


@pytest.mark.parametrize("block_lines", [3, 1000])
def test_allocation_preserves_totals_after_rounding(table, block_lines):
    rng = Random(5)
    weights = {
        f"o{n}": rng.choices([0, 1, 3, 7], k=rng.randint(1, 20)) for n in range(20)
    }
    weights |= {"free": [0, 0, 0], "unpaid": [1, 2]}
    amounts = {
        key: Decimal(rng.randint(-999, 9999)) / 100
        for key in weights
        if key != "unpaid"
    }
    lines, expected = [], []
    for key, line_weights in weights.items():
        effective_weights = (
            line_weights if any(line_weights) else [1] * len(line_weights)
        )
        allocated_total = 0
        for i, cumulative_weight in enumerate(accumulate(effective_weights)):
            cumulative_amount = (
                amounts.get(key, Decimal(0))
                * cumulative_weight
                / sum(effective_weights)
            )
            line_amount = (
                cumulative_amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
                - allocated_total
            )
            allocated_total += line_amount
            lines.append((key, 2 * i - 5, line_weights[i]))
            expected.append((*lines[-1], line_amount))

    allocated_df = allocate(
        table("key string, line int, weight int", lines),
        table("key string, amount decimal(20, 2)", amounts.items()),
        "key",
        "line",
        block_lines,
    )
    assert collect_sorted_rows(allocated_df) == sort_rows(expected)
