"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def named_columns(**expressions: Column | str) -> list[Column]:
    """Alias each expression to its keyword: ``df.agg(*named_columns(orders="count(*)"))``."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def temp_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a prefix of any column in ``rows``."""
    name = f"_{base_name}"
    while any(column.lower().startswith(name) for column in rows.columns):
        name = f"_{name}"
    return name


def with_columns_no_inline(rows: DataFrame, **expressions: Column | str) -> DataFrame:
    """Add expensive columns without letting downstream filters recompute them.

    The optimizer inlines a regular column's expression into every predicate that references it. It
    does not inline generator output, and this generator emits exactly one row per input row.
    """
    return rows.select("*", F.inline(F.array(F.struct(*named_columns(**expressions)))))


def observe_metrics(
    rows: DataFrame, metrics: Sequence[Column]
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a function that fetches ``metrics`` after an action.

    The metrics are collected during the action. They need a separate scan only if Spark skipped
    the observed rows because the other side of a join was empty.
    """
    observation = Observation()

    def get_metrics() -> dict:
        # PySpark fails to convert the empty result of an observation that never ran.
        with suppress(Py4JJavaError):
            if observed := observation.get:
                return observed
        return rows.agg(*metrics).first().asDict()

    return rows.observe(observation, *metrics), get_metrics


def filter_partitions(rows: DataFrame, partition_values: DataFrame) -> DataFrame:
    """Prune ``rows`` to the partitions listed in the single column of ``partition_values``.

    This collects one value per partition, which is less than scan planning already collects.
    """
    (column,) = partition_values.columns
    return rows.where(
        F.col(column).isin(
            [value for (value,) in partition_values.distinct().collect()]
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates of different tables into one row without a join."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )


def aggregate_per_column(
    rows: DataFrame, metrics: Mapping[str, Mapping[str, Column | str]]
) -> DataFrame:
    """Return one row of aggregates per ``column_name``, computed in a single pass over ``rows``."""
    structs = [
        F.struct(*named_columns(column_name=F.lit(column), **aggregates))
        for column, aggregates in metrics.items()
    ]
    return rows.select(F.inline(F.array(*structs)))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame that needs no Python worker from a few local rows, such as job metrics."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few expensive rows (whole files) across all cores.

    A scan that already uses most cores is returned unchanged, so large input is never shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if 2 * rows.rdd.getNumPartitions() > cores else rows.repartition(cores)
