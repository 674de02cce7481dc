"""Test that sketch estimates stay within their error bounds on messy, empty and large datasets."""

from bisect import bisect_left, bisect_right

import pytest

from starmart.quality.queries import approx_heavy_keys, approx_key_cardinality
from starmart.reports.queries import approx_buyers_by_period, approx_price_quantiles
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["messy", "empty", "sf0.1"])
def folder(request, tables_named):
    return tables_named(request.param)


def close_to(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_key_cardinality_is_within_tolerance(spark, folder):
    estimates = collect_sorted_rows(approx_key_cardinality(spark, folder))
    assert len(estimates) == 9
    for table, column, non_null_count, distinct_count in estimates:
        exact_sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        [(exact_non_null, exact_distinct)] = run_sql(folder, exact_sql).fetchall()
        assert (non_null_count, distinct_count) == (
            exact_non_null,
            close_to(exact_distinct),
        )


def test_approx_heavy_keys_match_exact_counts(spark, folder):
    exact_sql = """
        SELECT name, value, count(*)
        FROM (UNPIVOT raw_order_items ON seller_id, product_id, order_id)
        GROUP BY ALL HAVING 100 * count(*) > (SELECT count(*) FROM raw_order_items)"""
    assert collect_sorted_rows(approx_heavy_keys(spark, folder)) == sorted(
        run_sql(folder, exact_sql).fetchall()
    )


def test_approx_buyers_by_period_is_within_tolerance(spark, folder):
    exact_sql = """-- uses: sold_items
        SELECT category, period, count(*), count(DISTINCT customer_unique_id)
        FROM sold_items, unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all']) p(period)
        WHERE in_calendar GROUP BY ALL"""
    expected = [
        (*row[:3], close_to(row[3]))
        for row in sorted(run_sql(folder, exact_sql).fetchall())
    ]
    assert collect_sorted_rows(approx_buyers_by_period(spark, folder)) == expected


def test_approx_price_quantiles_are_within_rank_tolerance(spark, folder):
    exact_sql = """-- uses: sold_items
        SELECT category, list(price ORDER BY price)
        FROM sold_items WHERE price IS NOT NULL GROUP BY category"""
    prices = dict(run_sql(folder, exact_sql).fetchall())
    estimates = collect_sorted_rows(approx_price_quantiles(spark, folder))
    assert {row[0]: row[1] for row in estimates} == {
        c: len(values) for c, values in prices.items()
    }
    for category, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, price in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(prices[category], price) + 1
            max_rank = bisect_right(prices[category], price)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
