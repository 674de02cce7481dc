"""Surrogate keys: gapless sequences for full rebuilds, hashes for keys that must stay stable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.errors import CheckFailed
from starmart.operators.numbering import with_global_row_number


def with_sequential_key(
    df: DataFrame, business_id: str, key: str, folder: str | None = None
) -> DataFrame:
    """Prepend a ``key`` column numbered 1 to n by ascending business id, nulls last.

    Duplicate ids are ordered by the remaining columns, so rebuilds are deterministic.
    """
    tie_breakers = [column for column in df.columns if column != business_id]
    return with_global_row_number(
        df, [F.asc_nulls_last(business_id), *tie_breakers], key, folder=folder
    )


def hash_key(*columns: str) -> Column:
    """Return a 64-bit hash key that depends only on the values of ``columns``.

    Spark's hash skips nulls, so a null indicator per value distinguishes ``('a', null)`` from
    ``(null, 'a')``.
    """
    return F.expr(
        f"xxhash64({', '.join(f'{column}, isnull({column})' for column in columns)})"
    )


def require_unique_keys(df: DataFrame, *key_columns: str) -> None:
    """Raise ``CheckFailed`` if ``df`` contains duplicate keys."""
    duplicates = df.groupBy(*key_columns).count().filter("count > 1").take(1)
    if duplicates:
        raise CheckFailed(
            f"several members have the same key: {duplicates[0].asDict()}"
        )
