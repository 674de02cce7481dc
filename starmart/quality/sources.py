"""Pre-build source checks: key uniqueness, referential integrity, headers and completeness."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starmart.concurrency import run_concurrently
from starmart.errors import SourceError
from starmart.functions.dates import calendar_months_between
from starmart.operators.frames import named_columns, combine_aggregates, union_all
from starmart.operators.joins import lookup
from starmart.plans.conformed import get_current_orders
from starmart.quality.profiles import union_profiles
from starmart.scratch import materialize
from starmart.sources.exports import select_csv_files, headers
from starmart.sources.staging import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    SOURCE_FILE,
    STAR_SOURCES,
    TRANSLATIONS,
    Source,
    Staging,
    filter_valid_keys,
)

KEYED_SOURCES = (ORDERS, ITEMS, PAYMENTS)
ORDER_STEPS = ("purchase", "approved", "shipped", "delivered")

# Maps each parent source to the child sources that reference its id.
CHILD_SOURCES = {
    CUSTOMERS: (ORDERS,),
    PRODUCTS: (ITEMS,),
    SELLERS: (ITEMS,),
    ORDERS: (ITEMS, PAYMENTS, REVIEWS),
}


def count_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count ``total_rows`` and ``distinct_keys``. Keys with nulls count only if composite."""
    key_expr = (
        key_columns[0] if len(key_columns) == 1 else f"struct({', '.join(key_columns)})"
    )
    return df.selectExpr(
        "count(*) AS total_rows", f"count(DISTINCT {key_expr}) AS distinct_keys"
    )


def check_key_uniqueness(
    staging: Staging, sources: Sequence[Source] = KEYED_SOURCES
) -> DataFrame:
    """Check that each source has as many distinct keys as rows, comparing keys as strings."""
    counts = union_profiles(
        {source.table: count_keys(staging[source], source.key) for source in sources}
    )
    return counts.selectExpr("*", "total_rows = distinct_keys AS is_unique")


def find_duplicate_keys(
    staging: Staging, sources: Sequence[Source] = KEYED_SOURCES
) -> DataFrame:
    """Find duplicate keys. ``version_count`` is 1 for exact duplicates and higher for updated rows.

    The duplicate keys are materialized first, so that only their rows are compared by content.
    """

    def find_source_duplicates(source: Source) -> DataFrame:
        df = staging[source]
        key_columns = list(source.key)
        duplicate_keys = materialize(
            df.groupBy(key_columns).count().filter("count > 1").drop("count")
        )
        count_exprs = {
            "row_count": "count(*)",
            "version_count": f"count(DISTINCT struct({', '.join(source.attributes)}))",
            "file_count": f"count(DISTINCT {SOURCE_FILE})",
        }
        grouped = lookup(
            df, duplicate_keys, key_columns, "left_semi", nulls_match=True
        ).groupBy(key_columns)
        return grouped.agg(*named_columns(**count_exprs)).selectExpr(
            f"'{source.table}' AS table_name",
            source.id,
            f"string({source.sequence or 'NULL'}) AS sequence_text",
            *count_exprs,
        )

    return union_all(
        run_concurrently(
            staging.spark, [partial(find_source_duplicates, s) for s in sources]
        )
    )


def find_orphan_keys(staging: Staging) -> DataFrame:
    """Find non-null foreign keys with no parent row, and count the rows that use each one."""

    def find_orphans(parent: Source) -> DataFrame:
        foreign_keys = union_profiles(
            {
                child.table: staging[child][[parent.id]]
                for child in CHILD_SOURCES[parent]
            }
        )
        key_counts = foreign_keys.dropna().groupBy("table_name", parent.id).count()
        return key_counts.join(staging.ids(parent), parent.id, "left_anti").selectExpr(
            "table_name",
            f"'{parent.id}' AS column_name",
            f"{parent.id} AS missing_id",
            "count AS row_count",
        )

    return union_all(find_orphans(parent) for parent in CHILD_SOURCES)


def multi_location_persons(customers: DataFrame) -> DataFrame:
    """Find persons with multiple delivery cities or states, whose history SCD Type 1 overwrites."""
    return (
        customers.groupBy("customer_unique_id")
        .agg(
            *named_columns(
                city_count="count(DISTINCT customer_city)",
                state_count="count(DISTINCT customer_state)",
            )
        )
        .filter("city_count > 1 OR state_count > 1")
    )


def compute_informational_metrics(staging: Staging) -> DataFrame:
    """Return one row of monitoring metrics that never block a load."""
    is_multi_location = "min(customer_city) < max(customer_city) OR min(customer_state) < max(customer_state)"
    persons = (
        staging[CUSTOMERS]
        .groupBy("customer_unique_id")
        .agg(*named_columns(several=is_multi_location))
    )
    translated_categories = staging.ids(TRANSLATIONS).selectExpr(
        "*", "true AS translated"
    )
    products = lookup(
        staging[PRODUCTS], translated_categories, "product_category_name", "left"
    )
    payment_counts = staging[PAYMENTS].groupBy("order_id").count()
    return combine_aggregates(
        persons.selectExpr("count_if(several) AS multi_location_persons"),
        products.selectExpr(
            "count_if(product_category_name IS NULL) AS products_without_category",
            "count_if(product_weight_g IS NULL) AS products_without_weight",
            "count(product_category_name) - count(translated) AS products_without_translation",
        ),
        payment_counts.selectExpr("count_if(count > 1) AS multi_payment_orders"),
    )


def item_arrival_delay(staging: Staging) -> DataFrame:
    """Count items by the number of months from purchase to first arrival and to last update.

    The arrival month is parsed from the export's file name, or its folder prefix for landed data.
    """
    month_pattern = "([0-9]{4}-[0-9]{2})"
    path_pattern = (
        f"^{month_pattern}"
        if staging.landed
        else rf"^{ITEMS.name}_{month_pattern}\.csv\z"
    )
    month_expr = f"regexp_extract({SOURCE_FILE}, r'{path_pattern}')"
    if staging.landed and (
        undated_row := staging[ITEMS].filter(f"{month_expr} = ''").first()
    ):
        raise SourceError(
            f"{undated_row[SOURCE_FILE]} is not in a folder that starts with its date"
        )
    arrivals = (
        filter_valid_keys(staging[ITEMS], ITEMS)
        .selectExpr(*ITEMS.key, f"try_cast({month_expr} AS date) AS exported")
        .groupBy(*ITEMS.key)
        .agg(*named_columns(first_export="min(exported)", last_export="max(exported)"))
    )
    purchases = get_current_orders(staging, ["purchase"]).select(
        "order_id", "purchase_date"
    )
    delay_columns = named_columns(
        first_delay=calendar_months_between("purchase_date", "first_export"),
        last_delay=calendar_months_between("purchase_date", "last_export"),
    )
    grouped = lookup(arrivals, purchases, "order_id").groupBy(*delay_columns)
    return grouped.agg(*named_columns(item_count="count(*)")).filter(
        "first_delay IS NOT NULL"
    )


def find_out_of_order_steps(staging: Staging) -> DataFrame:
    """Find steps of current orders dated before a preceding step, with the gap as ``days_early``."""
    date_columns = [f"{step}_date" for step in ORDER_STEPS]
    step_exprs = [
        f"'{ORDER_STEPS[i]}', {date_columns[i]}, greatest({', '.join(date_columns[: i + 1])})"
        for i in range(1, len(date_columns))
    ]
    return (
        get_current_orders(staging, ORDER_STEPS)
        .selectExpr(
            "order_id",
            f"stack({len(step_exprs)}, {', '.join(step_exprs)}) AS (step, day, reached)",
        )
        .filter("day < reached")
        .selectExpr(
            "order_id",
            "step",
            "day AS step_date",
            "datediff(reached, day) AS days_early",
        )
    )


def check_headers(
    exports: DataFrame, sources: Sequence[Source] = STAR_SOURCES
) -> DataFrame:
    """Report missing and extra header columns for each export of a declared source."""
    schema_entries = ", ".join(
        f"'{source.name}', split('{','.join(source.columns)}', ',')"
        for source in sources
    )
    files = (
        select_csv_files(exports)
        .selectExpr(
            "*", f"try_element_at(map({schema_entries}), source_name) AS declared"
        )
        .filter("declared IS NOT NULL")
    )
    return (
        headers(files, "file_path", "source_name", "declared")
        .selectExpr(
            "file_path",
            "source_name",
            "array_join(sort_array(array_except(declared, header)), ',') AS missing_columns",
            "array_join(sort_array(array_except(header, declared)), ',') AS extra_columns",
        )
        .selectExpr("*", "missing_columns = '' AS passed")
    )
