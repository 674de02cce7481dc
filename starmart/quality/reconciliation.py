"""Quality gates, staging-to-fact reconciliation and row count checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import read_unrounded_money
from starmart.functions.dates import DateRange, date_key
from starmart.functions.measures import percent, total
from starmart.operators.compare import COPIES
from starmart.operators.frames import (
    named_columns,
    combine_aggregates,
    aggregate_per_column,
    union_all,
)
from starmart.operators.series import build_calendar
from starmart.plans.mart import Mart
from starmart.plans.schema import (
    CALENDAR_SPAN,
    DIM_DATE,
    FACT_ITEMS,
    FACT_PAYMENTS,
    FACTS,
    MEMBER_DIMENSIONS,
    Fact,
)
from starmart.quality.profiles import (
    MetricExpressions,
    union_profiles,
    count_table_rows,
)
from starmart.quality.sources import count_keys
from starmart.sources.staging import ITEMS, ORDERS, PAYMENTS, Staging

EXACT_DECIMAL_TYPE = "decimal(38, 6)"

# Maps each blocking check to its (expected, observed) metric columns.
QUALITY_GATE_CHECKS = {
    "order_key": ("order_rows", "order_keys"),
    "item_key": ("item_rows", "item_keys"),
    "item_rows": ("item_rows", "item_facts"),
    "item_price": ("source_total", "fact_total"),
    "payment_rows": ("payment_rows", "payment_facts"),
}


def _compute_source_metrics(staging: Staging, fact: Fact) -> DataFrame:
    """Count all staged rows of a fact's source and sum their unrounded amounts."""
    amounts = staging[fact.source].select(
        *named_columns(amount=read_unrounded_money(fact.measure))
    )
    return amounts.agg(
        *named_columns(
            source_rows="count(*)", source_total=total("amount", EXACT_DECIMAL_TYPE)
        )
    )


def _count_fact_rows(mart: Mart, fact: Fact) -> DataFrame:
    return mart.counted(fact).agg(*named_columns(row_count=total(COPIES, "bigint")))


def evaluate_quality_gate(staging: Staging, mart: Mart) -> DataFrame:
    """Run the blocking checks: unique source keys, and row counts and price total match staging."""
    metrics = combine_aggregates(
        count_keys(staging[ORDERS], ORDERS.key).toDF("order_rows", "order_keys"),
        count_keys(staging[ITEMS], ITEMS.key).toDF("item_rows", "item_keys"),
        _compute_source_metrics(staging, FACT_ITEMS),
        staging[PAYMENTS].selectExpr("count(*) AS payment_rows"),
        mart.items("price").agg(
            *named_columns(item_facts="count(*)", fact_total=total("price"))
        ),
        _count_fact_rows(mart, FACT_PAYMENTS).toDF("payment_facts"),
    )
    checks = ", ".join(
        f"'{name}', {expected}::{EXACT_DECIMAL_TYPE}, {observed}::{EXACT_DECIMAL_TYPE}"
        for name, (expected, observed) in QUALITY_GATE_CHECKS.items()
    )
    stack_expr = f"stack({len(QUALITY_GATE_CHECKS)}, {checks}) AS (check_name, expected, observed)"
    return metrics.selectExpr(stack_expr).selectExpr(
        "*", "expected = observed AS passed"
    )


def _compute_fact_metrics(df: DataFrame, fact: Fact) -> DataFrame:
    row_weight = COPIES if COPIES in df.columns else "1"
    per_key = df.groupBy(*fact.source.key).agg(
        *named_columns(
            held=f"sum({row_weight})", amount=f"sum({fact.measure} * {row_weight})"
        )
    )
    return per_key.agg(
        *named_columns(
            fact_rows=total("held", "bigint"),
            duplicate_keys="count_if(held > 1)",
            fact_total=total("amount"),
        )
    )


def reconcile_fact(
    staging: Staging, fact: Fact, builds: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile ``fact`` with staging on row count, duplicate keys and total, one row per build."""
    build_metrics = [
        _compute_fact_metrics(builds[b], fact).select(F.struct("*").alias(b))
        for b in builds
    ]
    is_reconciled = (
        "source_rows = fact_rows AND source_total = fact_total AND duplicate_keys = 0"
    )
    return (
        combine_aggregates(_compute_source_metrics(staging, fact), *build_metrics)
        .unpivot(["source_rows", "source_total"], list(builds), "build", "figures")
        .select("*", "figures.*")
        .selectExpr(
            "build",
            f"'{fact.name}' AS fact_name",
            "source_rows",
            "fact_rows",
            "duplicate_keys",
            "source_total",
            "fact_total",
            f"{is_reconciled} AS reconciled",
        )
    )


def check_calendar_coverage(mart: Mart, span: DateRange = CALENDAR_SPAN) -> DataFrame:
    """Count rows whose date is null or outside the calendar, per fact table and date role."""

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(COPIES))))

    def build_date_metrics(date_column: str) -> MetricExpressions:
        return {
            "null_rows": count_rows_where(F.isnull(date_column)),
            "outside_rows": count_rows_where(~span.holds(date_column)),
            "min_key": date_key(f"min({date_column})"),
            "max_key": date_key(f"max({date_column})"),
        }

    def check_fact(fact: Fact) -> DataFrame:
        date_columns = [f"{role}_date" for role in fact.date_roles]
        role_metrics = aggregate_per_column(
            mart.counted(fact, date_columns),
            {f"{c}_key": build_date_metrics(c) for c in date_columns},
        )
        return role_metrics.selectExpr(
            f"'{fact.name}' AS fact_name", "*", "outside_rows = 0 AS passed"
        )

    return union_all(check_fact(fact) for fact in FACTS)


def count_mart_rows(mart: Mart) -> DataFrame:
    """Return the ``row_count`` of each of the six mart tables."""
    fact_counts = union_profiles(
        {fact.name: _count_fact_rows(mart, fact) for fact in FACTS}
    )
    dimensions = {
        dimension.name: mart.ids(dimension) for dimension in MEMBER_DIMENSIONS
    }
    dimensions[DIM_DATE.name] = build_calendar(fact_counts.sparkSession, CALENDAR_SPAN)
    return count_table_rows(dimensions).unionByName(fact_counts)


def compare_row_counts(expectations: DataFrame, observed: DataFrame) -> DataFrame:
    """Compare the :func:`count_mart_rows` results of a baseline load and the current load."""
    baseline = expectations.toDF("table_name", "baseline_rows")
    return baseline.join(
        observed.toDF("table_name", "observed_rows"), "table_name", "full"
    ).select(
        "*",
        *named_columns(
            change_percent=percent("observed_rows - baseline_rows", "baseline_rows"),
            matches="observed_rows <=> baseline_rows",
        ),
    )
