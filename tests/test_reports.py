"""Test report business rules on sample orders, and result parity between warehouse and staging."""

from datetime import date
from decimal import Decimal

import pytest

from starmart.errors import SourceError
from starmart.jobs.queries import warehouse_rebuild
from starmart.plans.mart import StagedMart
from starmart.reports import deliveries, queries, sales
from tests.support import (
    assert_same_rows,
    get_final_plan,
    item,
    order,
    collect_sorted_rows,
    run_reference_query,
)

STAR_SCHEMA_REPORTS = [
    "monthly_sales_change",
    "top_categories_per_year",
    "late_delivery_rate",
    "item_sales_wide",
    "seller_scorecard",
    "sales_calendar_rollup",
    "order_drill_across",
]


@pytest.fixture(scope="module")
def loaded(spark, messy_tables, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    warehouse_rebuild(spark, messy_tables, warehouse_dir)
    return warehouse_dir


def test_month_without_sales_is_zero_and_next_percent_change_is_null(staged):
    month_by_status = {
        "delivered": "01",
        "canceled": "02",
        "unavailable": "02",
        None: "02",
        "": "03",
    }
    orders = [
        order(f"o {s}", status=s, purchased=f"2017-{m}-28")
        for s, m in month_by_status.items()
    ]
    mart = StagedMart(
        staged(raw_orders=orders, raw_order_items=[item(o[0]) for o in orders])
    )
    series = collect_sorted_rows(sales.monthly_sales_series(mart, sales.REPORT_MONTHS))
    assert len(series) == 20
    assert series[:3] == [
        (date(2017, 1, 1), 10, None, None, None),
        (date(2017, 2, 1), 0, 10, -10, -100),
        (date(2017, 3, 1), 10, 0, 10, None),
    ]


def test_top_categories_keeps_ties_at_rank_five(staged):
    prices = dict(zip("abcdefg", ["9", "8", "7", "6", "5", "5.001", "4"], strict=True))
    staging = staged(
        raw_order_items=[
            item("o1", str(n), p, price=prices[p]) for n, p in enumerate(prices)
        ],
        raw_products=[(name, name, None, "products.csv") for name in prices],
        raw_category_translation=[
            (name, name.upper(), "translation.csv") for name in prices
        ],
    )
    top_rows = sales.top_categories(StagedMart(staging)).collect()
    assert [(row.category, row.position) for row in top_rows] == list(
        zip("ABCDEF", [1, 2, 3, 4, 5, 5])
    )


def test_late_rate_counts_distinct_orders_regardless_of_status(staged):
    orders = [
        order(
            "late", status="canceled", delivered="2017-03-06", estimated="2017-03-05"
        ),
        order("same day", delivered="2017-03-05 23:00:00", estimated="2017-03-05"),
        order("early", delivered="2017-03-04", estimated="2017-03-05"),
        order("on its way", estimated="2017-03-05"),
        order("without items", delivered="2017-03-06", estimated="2017-03-05"),
    ]
    items = [item("late", "2"), *(item(row[0]) for row in orders[:-1])]
    rate_df = deliveries.late_rate(
        StagedMart(staged(raw_orders=orders, raw_order_items=items))
    )
    assert collect_sorted_rows(rate_df) == [(3, 1, Decimal("33.33"))]


@pytest.mark.parametrize("name", STAR_SCHEMA_REPORTS)
def test_warehouse_report_matches_reference_sql_on_staging(
    spark, loaded, messy_tables, name
):
    report_df = getattr(queries, name)(spark, loaded)
    assert_same_rows(
        collect_sorted_rows(report_df),
        run_reference_query(messy_tables, name).fetchall(),
    )


def test_monthly_sales_prunes_partitions_and_skips_dimension_joins(spark, loaded):
    plan = get_final_plan(queries.monthly_sales_change(spark, loaded))
    assert "PartitionFilters: [isnotnull(month_key" in plan and "Join" not in plan


def test_report_raises_when_star_schema_lacks_required_columns(spark, loaded):
    with pytest.raises(
        SourceError, match="does not keep .*delivery_state.* run this on staging"
    ):
        queries.late_rate_by_route(spark, loaded)
