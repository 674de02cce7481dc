"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.operators.frames import named_columns
from starmart.plans.mart import Mart
from starmart.plans.schema import CALENDAR_SPAN
from starmart.scratch import materialize

# Order counts and sales are long-tailed, so they are log-transformed before clustering.
_RFM_FEATURES = ("-unix_date(last_purchase)", "ln(order_count)", "ln(sales)")


def _aggregate_customer_purchases(mart: Mart) -> DataFrame:
    orders = (
        mart.sold()
        .purchased_in(CALENDAR_SPAN)
        .items_per_order(
            "customer_unique_id",
            "purchase_date",
            paid="sum(price) FILTER (WHERE price > 0)",
        )
    )
    rfm_aggs = named_columns(
        last_purchase="max(purchase_date)", order_count="count(*)", sales=total("paid")
    )
    return (
        orders.filter("paid IS NOT NULL").groupBy("customer_unique_id").agg(*rfm_aggs)
    )


def segment(mart: Mart, n_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each customer's recency in days, order count, sales and zero-based ``segment``."""
    customers = materialize(_aggregate_customer_purchases(mart))
    stats_exprs = (
        f"struct(min({expr}) < max({expr}), avg({expr}), stddev_pop({expr}))"
        for expr in _RFM_FEATURES
    )
    as_of_date, *feature_stats = customers.selectExpr(
        "max(last_purchase)", *stats_exprs
    ).first()
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (has_variance, mean, stddev) in zip(
            _RFM_FEATURES, feature_stats, strict=True
        )
        if has_variance
    ]
    if scaled_features:
        features_df = customers.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        kmeans = KMeans(
            k=n_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
        )
        segmented_df = kmeans.fit(features_df).transform(features_df)
    else:
        segmented_df = customers.withColumn("segment", F.lit(0))
    recency = F.datediff(F.lit(as_of_date), "last_purchase").alias("recency_days")
    return segmented_df.select(
        "customer_unique_id", recency, "order_count", "sales", "segment"
    )
