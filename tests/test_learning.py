"""Test that the models outperform naive baselines on held-out data and handle edge cases."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from starmart.learning import deliveries, forecast, queries, weights
from starmart.plans.mart import StagedMart
from tests.support import assert_same_rows, item, order, collect_sorted_rows, run_sql

# For each model: reference SQL for the non-prediction columns, and the valid prediction range.
PARTIAL_REFERENCE_QUERIES = {
    "customer_segments": (
        """-- uses: sold_items
        SELECT customer_unique_id, max(max(purchased)) OVER () - max(purchased),
               count(DISTINCT order_id), sum(price)
        FROM sold_items WHERE in_calendar AND price > 0 GROUP BY 1""",
        (0, 4),
    ),
    "late_delivery_risk": (
        """-- uses: item_facts
        SELECT DISTINCT order_id, delivered > estimated AS late FROM item_facts
        WHERE purchase_date_key BETWEEN 20180501 AND 20191231 AND late IS NOT NULL""",
        (0, 1),
    ),
    "delivery_days_estimate": (
        """-- uses: item_facts
        SELECT DISTINCT order_id, delivered - purchased AS days FROM item_facts
        WHERE purchase_date_key BETWEEN 20180501 AND 20191231 AND days >= 0""",
        (0, 365),
    ),
    "product_weight_imputation": (
        """-- uses: dim_product
        SELECT product_id, if(product_weight_g > 0, product_weight_g, NULL) AS known,
               known IS NOT NULL AND product_id[-1] IN ('0', '1', '2')
        FROM dim_product""",
        (1, 1e9),
    ),
    "category_sales_forecast": (
        """-- uses: sold_items
        SELECT category, ahead, coalesce(sum(price) FILTER (WHERE month = ahead), 0)
        FROM sold_items, unnest(['2018-06-01', '2018-07-01', '2018-08-01']::DATE[]) months(ahead)
        GROUP BY ALL HAVING bool_or(purchase_date_key BETWEEN 20170101 AND 20180531)""",
        (0, 1e18),
    ),
}


@pytest.fixture(scope="module")
def large_shop(tables_named):
    return tables_named("sf0.1")


@pytest.mark.parametrize("dataset", ["messy", "tiny", "empty"])
@pytest.mark.parametrize("name", PARTIAL_REFERENCE_QUERIES)
def test_every_row_has_prediction_within_bounds(spark, tables_named, name, dataset):
    data_dir, (sql, (lower_bound, upper_bound)) = (
        tables_named(dataset),
        PARTIAL_REFERENCE_QUERIES[name],
    )
    rows = collect_sorted_rows(getattr(queries, name)(spark, data_dir))
    assert_same_rows([row[:-1] for row in rows], run_sql(data_dir, sql).fetchall())
    assert all(lower_bound <= row[-1] <= upper_bound for row in rows)


def test_customer_segments_converge_with_low_within_cluster_variance(spark, large_shop):
    customers_pdf = queries.customer_segments(spark, large_shop).toArrow().to_pandas()
    features = np.c_[
        customers_pdf.recency_days,
        np.log(customers_pdf[["order_count", "sales"]].astype(float)),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers_pdf.segment) == set(range(5))
    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    assert ((features - centroids[customers_pdf.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def test_late_delivery_risk_meets_auc_threshold(spark, large_shop):
    orders_pdf = queries.late_delivery_risk(spark, large_shop).toArrow().to_pandas()
    num_late = orders_pdf.is_late.sum()
    u_statistic = (
        orders_pdf.late_probability.rank()[orders_pdf.is_late].sum()
        - num_late * (num_late + 1) / 2
    )
    assert u_statistic / (num_late * (len(orders_pdf) - num_late)) >= 0.70


def test_delivery_days_estimate_outperforms_median_baseline(spark, large_shop):
    median_sql = """-- uses: item_facts
        SELECT median(days) FROM (
            SELECT DISTINCT order_id, delivered - purchased AS days FROM item_facts
            WHERE purchase_date_key BETWEEN 20160101 AND 20180430 AND days >= 0)"""
    [(median,)] = run_sql(large_shop, median_sql).fetchall()
    orders_pdf = queries.delivery_days_estimate(spark, large_shop).toArrow().to_pandas()
    error = (orders_pdf.actual_days - orders_pdf.predicted_days).abs()
    baseline_error = (orders_pdf.actual_days - median).abs()
    assert error.mean() <= 0.93 * baseline_error.mean()


def test_weight_imputation_outperforms_median_baseline(spark, large_shop):
    products_pdf = (
        queries.product_weight_imputation(spark, large_shop).toArrow().to_pandas()
    )
    holdout_pdf = products_pdf[products_pdf.held_out]
    median = products_pdf.known_weight_g[~products_pdf.held_out].median()
    error = np.log(holdout_pdf.predicted_weight_g / holdout_pdf.known_weight_g).abs()
    assert (
        error.mean() <= 0.7 * np.log(median / holdout_pdf.known_weight_g).abs().mean()
    )


def test_sales_forecast_meets_wape_threshold(spark, large_shop):
    forecast_pdf = (
        queries.category_sales_forecast(spark, large_shop).toArrow().to_pandas()
    )
    actual = forecast_pdf.actual_sales.astype(float)
    assert (forecast_pdf.forecast_sales - actual).abs().sum() <= 0.2 * actual.sum()


def test_delivery_model_learns_seller_delay_without_target_leakage(staged):
    def train_and_predict(holdout_delivery_days: int) -> list[tuple]:
        rng, orders, items = Random(1), [], []
        for i in range(120):
            seller = ("quick", "slow")[i % 2]
            purchase_date = date(2018, 1, 3) + timedelta(i)
            days = rng.randint(2, 4) * (5 if seller == "slow" else 1)
            delivery_date = purchase_date + timedelta(
                days
                if purchase_date < deliveries.SCORING_START_DATE
                else holdout_delivery_days
            )
            dates = map(
                str, (purchase_date, delivery_date, purchase_date + timedelta(9))
            )
            orders.append(order(f"{seller}{i}", "c1", "delivered", *dates))
            items.append(item(f"{seller}{i}", seller=seller))
        sellers = [(name, None, None, "sellers.csv") for name in ("quick", "slow")]
        mart = StagedMart(
            staged(raw_orders=orders, raw_order_items=items, raw_sellers=sellers)
        )
        return collect_sorted_rows(
            deliveries.predict(mart).drop("actual_days", "is_late")
        )

    quick_row, slow_row = train_and_predict(holdout_delivery_days=1)
    assert (quick_row[1], slow_row[1]) == pytest.approx((3, 15), rel=0.15)
    assert quick_row[2] < 0.1 and slow_row[2] > 0.8
    assert_same_rows(train_and_predict(holdout_delivery_days=60), [quick_row, slow_row])


def test_predicted_delivery_time_can_exceed_one_year(staged):
    purchase_dates = [date(2018, 4, 2) + timedelta(i) for i in range(30)]
    orders = [
        order(str(d), "c1", "sent", str(d), str(d + timedelta(500)))
        for d in purchase_dates
    ]
    mart = StagedMart(
        staged(raw_orders=orders, raw_order_items=[item(row[0]) for row in orders])
    )
    (prediction,) = deliveries.predict(mart, longest_learned_days=1000).collect()
    assert prediction.predicted_days == pytest.approx(500)


def test_held_out_weight_is_imputed_from_freight_only(staged):
    true_weights = {f"p{n}9": 100 * n for n in range(1, 30)} | {"hidden0": 1500}
    items = [
        ("o1", str(n), p, "s1", "5", str(true_weights[p] / 50), "i.csv")
        for n, p in enumerate(true_weights)
    ]
    recorded_weights = true_weights | {"hidden0": 7}
    products = [
        (product_id, None, str(weight), "p.csv")
        for product_id, weight in recorded_weights.items()
    ]
    imputed_df = weights.impute_weights(
        staged(raw_order_items=items, raw_products=products)
    )
    assert collect_sorted_rows(imputed_df.where("held_out")) == [
        ("hidden0", 7, True, pytest.approx(1500, 0.1))
    ]


def test_theil_sen_trend_is_robust_to_outlier_month():
    totals = {
        month_offset: 100.0 + 5 * month_offset for month_offset in range(-9, 1)
    } | {-4: 900.0}
    assert forecast.fit_theil_sen_trend(totals) == (100, 5)
