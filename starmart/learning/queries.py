"""Queries that each train and apply a model on a folder of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.learning import deliveries, forecast, segments, weights
from starmart.plans.mart import open_mart
from starmart.sources.staging import Staging


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment(open_mart(spark, folder))


def late_delivery_risk(
    spark: SparkSession,
    folder: str,
    longest_learned_days: int = deliveries.MAX_TRAINING_DELIVERY_DAYS,
) -> DataFrame:
    """Return each recent order's late-delivery probability at purchase and its actual outcome."""
    predictions = deliveries.predict(
        open_mart(spark, folder), longest_learned_days=longest_learned_days
    )
    return predictions.filter("is_late IS NOT NULL").select(
        "order_id", "is_late", "late_probability"
    )


def delivery_days_estimate(
    spark: SparkSession,
    folder: str,
    longest_learned_days: int = deliveries.MAX_TRAINING_DELIVERY_DAYS,
) -> DataFrame:
    """Return each recent order's actual days to delivery and the days predicted at purchase."""
    predictions = deliveries.predict(
        open_mart(spark, folder), longest_learned_days=longest_learned_days
    )
    return predictions.filter("actual_days >= 0").select(
        "order_id", "actual_days", "predicted_days"
    )


def product_weight_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every product's weight, holding out some known weights for evaluation."""
    return weights.impute_weights(Staging.open(spark, folder))


def category_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return a three-month sales forecast for each category, along with actual sales."""
    return forecast.forecast(open_mart(spark, folder))
