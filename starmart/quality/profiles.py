"""Column profiles: nulls, unreadable values, distinct counts and hot keys, one scan per table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.errors import CheckFailed
from starmart.functions.casts import is_rounded
from starmart.functions.measures import distinct_estimate_sql
from starmart.functions.text import is_blank, is_null_token
from starmart.operators.frames import named_columns, aggregate_per_column, union_all
from starmart.sources.staging import ITEMS, ORDERS, PAYMENTS, PRODUCTS, Source, Staging

TYPED_SOURCES = (ORDERS, ITEMS, PAYMENTS, PRODUCTS)

STATISTICS_SCHEMA = """column_name string, row_count bigint, null_count bigint,
    approx_distinct bigint, min_value string, max_value string"""

MetricExpressions = dict[str, Column | str]


def union_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Union table profiles that share a schema, prepending a ``table_name`` column."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in profiles.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_profiles(
        {name: tables[name].selectExpr("count(*) AS row_count") for name in tables}
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and each column's null count under that column's name."""
    null_counts = (f"count_if({column} IS NULL) AS {column}" for column in df.columns)
    return df.selectExpr("count(*) AS row_count", *null_counts)


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls, blank strings and null tokens such as ``N/A`` in each column."""

    def build_metrics(column: str) -> MetricExpressions:
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "blank_count": f"count_if(trim({column}) = '')",
            "token_count": F.count_if(is_null_token(f"nullif({column}, '')")),
            "max_length": f"max(length({column}))",
        }

    return aggregate_per_column(
        df, {column: build_metrics(column) for column in columns}
    )


def profile_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def build_metrics(column: str) -> MetricExpressions:
        return {
            "filled_rows": f"count({column})",
            "approx_distinct": distinct_estimate_sql(column),
        }

    return aggregate_per_column(
        df, {column: build_metrics(column) for column in columns}
    )


def column_statistics(df: DataFrame) -> list[Column]:
    """Build one :data:`STATISTICS_SCHEMA` aggregate per column. Strings get a null min and max."""

    def build_stats_expr(column: str, dtype: str) -> str:
        range_expr = "int(NULL)" if dtype == "string" else column
        return f"""struct('{column}', count(*), count(*) - count({column}),
            {distinct_estimate_sql(column)}, string(min({range_expr})), string(max({range_expr})))"""

    return named_columns(
        **{column: build_stats_expr(column, dtype) for column, dtype in df.dtypes}
    )


def profile_casts(df: DataFrame, source: Source) -> DataFrame:
    """Count blanks, successful casts, failed casts and rounded values in each typed column."""

    def build_metrics(column: str) -> MetricExpressions:
        invalid_expr = (
            f"IF(_read_{column} IS NULL AND trim({column}) <> '', {column}, NULL)"
        )
        return {
            "blank_count": F.count_if(is_blank(column)),
            "readable_count": f"count(_read_{column})",
            "unreadable_count": f"count({invalid_expr})",
            "rounded_count": F.count_if(is_rounded(source.readers[column], column)),
            "least_unreadable": f"min({invalid_expr})",
            "passed": f"count({invalid_expr}) = 0",
        }

    parsed_df = df.withColumns(
        {f"_read_{c}": parser(c) for c, parser in source.readers.items()}
    )
    return aggregate_per_column(
        parsed_df, {column: build_metrics(column) for column in source.readers}
    )


def audit_casts(
    staging: Staging, sources: Sequence[Source] = TYPED_SOURCES, strict: bool = False
) -> DataFrame:
    """Run :func:`profile_casts` on each source. If ``strict``, raise on any failed cast."""
    audit_df = union_profiles(
        {source.table: profile_casts(staging[source], source) for source in sources}
    )
    if strict and (failed := audit_df.filter("NOT passed").collect()):
        messages = (
            f"{row.table_name}.{row.column_name} = {row.least_unreadable!r}"
            for row in failed
        )
        raise CheckFailed(f"unreadable values: {', '.join(messages)}")
    return audit_df


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find values whose relative frequency exceeds ``support``, without shuffling the table.

    A frequent-items sketch with ``2 / support`` counters per column selects the candidates, which
    bounds the broadcast size. A second scan counts only those candidates.
    """
    frequent_items = df.stat.freqItems(list(columns), support / 2).toDF(*columns)
    candidates = _unpivot_columns(frequent_items).selectExpr(
        "column_name", "explode(value) AS value"
    )
    return (
        _unpivot_columns(df.select(*columns))
        .join(F.broadcast(candidates), ["column_name", "value"], "left_semi")
        .groupBy("column_name", *named_columns(key_value="value"))
        .agg(*named_columns(approx_rows="count(*)"))
        .filter(F.col("approx_rows") > df.selectExpr(f"count(*) * {support}").scalar())
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    return df.unpivot([], df.columns, "column_name", "value")
