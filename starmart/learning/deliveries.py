"""Predict delivery time and the probability of late delivery at purchase time.

Both come from a single regression on log days in transit. The residual error around the prediction
determines the probability of delivery after the promised date.
"""

import math
from datetime import date

from pyspark.sql import DataFrame

from starmart.learning.regression import fit_linear, with_target_encoding
from starmart.operators.frames import named_columns
from starmart.plans.mart import Mart
from starmart.plans.schema import CALENDAR_SPAN
from starmart.scratch import materialize

# Orders purchased on or after this date are scored; earlier ones are used for training.
SCORING_START_DATE = date(2018, 5, 1)

# By default, longer actual or promised times are assumed to come from placeholder dates and are
# ignored in training.
MAX_TRAINING_DELIVERY_DAYS = 365

_GROUP_COLUMNS = ("seller_id", "delivery_state", "route")
_FEATURES = (
    *(f"{group}_effect" for group in _GROUP_COLUMNS),
    "within_state",
    "ln(sellers)",
    "ln(1 + freight)",
    "month(purchase_date) >= 11",
)
_MIN_STDDEV = 0.01


def _build_order_features(mart: Mart, scoring_start: date, max_days: int) -> DataFrame:
    """Build one feature row per delivered order.

    An order is complete when its last parcel arrives, so the slowest seller's effect is used.
    """
    time_cols = ["purchase_date", "actual_days", "promised_days"]
    parcels = mart.purchased_in(CALENDAR_SPAN).items_per_order(
        "seller_id",
        "seller_state",
        "delivery_state",
        "purchase_date",
        "delivered_date",
        "estimated_delivery_date",
        freight="max(freight_value)",
    )
    has_valid_duration = f"actual_days BETWEEN 0 AND {max_days}"
    is_training_row = f"purchase_date < DATE '{scoring_start}' AND {has_valid_duration}"
    labelled_df = parcels.filter("delivered_date IS NOT NULL").selectExpr(
        "* EXCEPT (delivered_date, estimated_delivery_date)",
        "seller_state || '>' || delivery_state AS route",
        "datediff(delivered_date, purchase_date) AS actual_days",
        "datediff(estimated_delivery_date, purchase_date) AS promised_days",
        f"IF({is_training_row}, ln(1 + actual_days), NULL) AS label",
    )
    encoded_df = with_target_encoding(
        materialize(labelled_df), "order_id", _GROUP_COLUMNS, prior_weight=10
    )
    return encoded_df.groupBy("order_id", "label", *time_cols).agg(
        *named_columns(
            **{f"{group}_effect": f"max({group}_effect)" for group in _GROUP_COLUMNS},
            within_state="every(seller_state = delivery_state)",
            sellers="count(*)",
            freight="greatest(max(freight), 0)",
        )
    )


def predict(
    mart: Mart,
    scoring_start: date = SCORING_START_DATE,
    longest_learned_days: int = MAX_TRAINING_DELIVERY_DAYS,
) -> DataFrame:
    """Return predictions and actuals for delivered orders purchased on or after ``scoring_start``.

    Deliveries longer than ``longest_learned_days`` are excluded from training, and longer promised
    times are treated as missing features. Such orders are still scored, and predictions are not
    capped.
    """
    orders = materialize(
        _build_order_features(mart, scoring_start, longest_learned_days)
    )
    has_valid_promise = f"promised_days BETWEEN 0 AND {longest_learned_days}"
    model = fit_linear(
        orders,
        [
            *_FEATURES,
            has_valid_promise,
            f"IF({has_valid_promise}, ln(1 + promised_days), 0)",
        ],
    )
    logistic_scale = max(model.error * math.sqrt(3) / math.pi, _MIN_STDDEV)
    margin = f"ln(1.5 + greatest(promised_days, -1)) - {model.prediction}"
    return orders.filter(f"purchase_date >= DATE '{scoring_start}'").selectExpr(
        "order_id",
        "actual_days",
        f"greatest(exp({model.prediction}) - 1, 0) AS predicted_days",
        "actual_days > promised_days AS is_late",
        f"1 / (1 + exp(({margin}) / {logistic_scale}D)) AS late_probability",
    )
