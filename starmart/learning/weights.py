"""Estimate product weights from category, price and freight cost, which increases with weight."""

from pyspark.sql import DataFrame

from starmart.functions.casts import read_rounded_integer
from starmart.learning.regression import fit_linear, with_target_encoding
from starmart.operators.frames import named_columns
from starmart.plans.conformed import get_current_lines
from starmart.scratch import materialize
from starmart.sources.staging import ITEMS, PRODUCTS, Staging

# Products whose id ends in one of these are held out of training to evaluate the model.
HOLDOUT_SUFFIXES = ("0", "1", "2")

_FEATURES = (
    "category_effect",
    "IF(log_freight IS NULL, category_effect, 0)",
    "log_freight",
    "log_freight IS NULL",
    "log_price",
    "log_price IS NULL",
)


def impute_weights(staging: Staging) -> DataFrame:
    """Return every product with its known weight, if any, and its predicted weight."""
    cost_features = (
        get_current_lines(staging, ITEMS)
        .groupBy("product_id")
        .agg(
            *named_columns(
                log_freight="avg(ln(freight_value))", log_price="avg(ln(price))"
            )
        )
    )
    products = (
        staging.current(PRODUCTS)
        .withColumn("grams", read_rounded_integer("product_weight_g"))
        .selectExpr(
            "product_id",
            "product_category_name AS category",
            "IF(grams > 0, grams, NULL) AS known_weight_g",
            f"(grams > 0) IS TRUE AND right(product_id, 1) IN {HOLDOUT_SUFFIXES} AS held_out",
            "IF(held_out, NULL, ln(known_weight_g)) AS label",
        )
        .join(cost_features, "product_id", "left")
    )
    encoded_df = with_target_encoding(
        materialize(products), "product_id", ["category"], prior_weight=1
    )
    model = fit_linear(encoded_df, _FEATURES)
    return encoded_df.selectExpr(
        "product_id",
        "known_weight_g",
        "held_out",
        f"least(greatest(exp({model.prediction}), 1D), 1e9) AS predicted_weight_g",
    )
