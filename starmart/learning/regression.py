"""Regression on DataFrames whose ``label`` column is set for training rows and null otherwise.

Targets of non-training rows are never stored in ``label``, which prevents target leakage.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import named_columns
from starmart.operators.joins import lookup

RIDGE_PENALTY = 1e-3
FOLDS = 5


class LinearFit(NamedTuple):
    """A fitted model as a SQL expression, with its training RMSE."""

    prediction: str
    error: float


def fit_linear(df: DataFrame, features: Sequence[str]) -> LinearFit:
    """Fit a ridge regression of ``label`` on SQL feature expressions, treating null features as 0.

    The normal equations are accumulated in a single pass. Without training rows the model predicts 0.
    """
    feature_exprs = [f"coalesce(double({feature}), 0D)" for feature in features]
    feature_vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    training_df = df.filter("label IS NOT NULL").select(
        "label", feature_vector.alias("features")
    )
    if training_df.isEmpty():
        return LinearFit("0D", 1.0)
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(training_df)
    weighted_terms = (
        f"{float(w)}D * {expr}"
        for w, expr in zip(model.coefficients, feature_exprs, strict=True)
    )
    prediction = " + ".join([f"{model.intercept}D", *weighted_terms])
    return LinearFit(f"({prediction})", model.summary.rootMeanSquaredError)


def with_target_encoding(
    df: DataFrame, id_col: str, group_cols: Sequence[str], prior_weight: float
) -> DataFrame:
    """Add ``<group>_effect`` columns: each group's mean label relative to the global mean.

    This encodes each categorical column as one feature, regardless of cardinality. Rows with the
    same ``id_col`` share a label, which counts once per group, and small groups are shrunk towards
    0. Training rows are encoded out-of-fold, because leave-one-out encoding would let a model infer
    the omitted label.
    """
    global_mean = df.selectExpr("coalesce(avg(label), 0D)").first()[0]
    df = df.selectExpr(
        "*", f"IF(label IS NULL, {FOLDS}, pmod(hash({id_col}), {FOLDS})) AS _fold"
    )
    training_df = df.filter("label IS NOT NULL")
    effects_sql = ", ".join(
        f"sum(label - {global_mean}D) FILTER (WHERE _fold <> {fold})"
        f" / (count_if(_fold <> {fold}) + {prior_weight})"
        for fold in range(FOLDS + 1)
    )
    for group in group_cols:
        samples = training_df.select(id_col, group, "label", "_fold").distinct()
        fold_effects = samples.groupBy(group).agg(
            *named_columns(_effects=f"array({effects_sql})")
        )
        df = lookup(df, fold_effects, group, "left").selectExpr(
            "* EXCEPT (_effects)", f"coalesce(_effects[_fold], 0) AS {group}_effect"
        )
    return df.drop("_fold")
