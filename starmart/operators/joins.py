"""Joins for warehouse loads: skew-tolerant lookups and combining facts without fan-out."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.scratch import materialize

# Keys with more rows than this on the fan-out side of a join are salted into buckets of this size.
ROWS_PER_TILE = 256


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join ``rows`` to ``table`` so that adaptive query execution (AQE) can split skewed keys.

    Spark splits a skewed join only if both sides come straight from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join breaks that whenever ``table`` was
    just grouped by the key, or the result is about to be. A null-safe comparison is planned on
    derived keys, which rules out both cases. Null keys still match nothing unless
    ``nulls_match`` is set, and a small ``table`` is still broadcast based on its runtime size.

    Skew is measured in compressed bytes, and rows containing only a hot key compress to almost
    nothing. Pre-aggregate such rows to counts per key before joining them.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [f"{key} <=> {alias}" for key, alias in key_aliases.items()]
    if not nulls_match:
        conditions += [
            f"{column} IS NOT NULL" for pair in key_aliases.items() for column in pair
        ]
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*key_aliases.values())
    )


def find_skewed_keys(table: DataFrame, on: str) -> DataFrame | None:
    """Return keys that need multiple salt buckets, with the bucket count in ``_tiles``, or None."""
    bucket_counts = table.groupBy(on).agg(
        F.expr(f"ceil(count(*) / {ROWS_PER_TILE}) AS _tiles")
    )
    skewed_keys = bucket_counts.filter(f"_tiles > 1 AND {on} IS NOT NULL")
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)


def fan_out(
    rows: DataFrame, table: DataFrame, on: str, crowded: DataFrame | None
) -> DataFrame:
    """Join like :func:`lookup` to a ``table`` with duplicate keys, salting the skewed ones.

    AQE sees only a join's input, which is small compared with the fanned-out result. So the table's
    rows for the keys in ``crowded`` (from :func:`find_skewed_keys`) are split into salt buckets,
    and the matching ``rows`` are replicated to each bucket to spread the join across tasks.
    """
    if crowded is None:
        return lookup(rows, table, on)
    salt = F.expr("monotonically_increasing_id() % _tiles")
    salted = materialize(
        lookup(table, crowded, on).withColumn("_tile", salt).drop("_tiles")
    )
    replicated = lookup(rows, crowded, on).selectExpr(
        "* EXCEPT (_tiles)", "explode(sequence(0L, _tiles - 1)) AS _tile"
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(num_partitions, on, "_tile") for side in (replicated, salted)
    )
    non_skewed = lookup(rows, lookup(table, crowded, on, "left_anti"), on)
    return non_skewed.unionByName(left.join(right, [on, "_tile"]).drop("_tile"))


def drill_across(
    summaries: Sequence[DataFrame], on: str, how: str = "full"
) -> DataFrame:
    """Join facts that have each been aggregated to one row per ``on``.

    Joining unaggregated facts would cause a many-to-many fan-out. Measures default to 0 where a
    fact has no row for a key.
    """
    combined = reduce(lambda left, right: left.join(right, on, how), summaries)
    measures = [field for field in combined.schema if field.name != on]
    return combined.selectExpr(
        on,
        *(
            f"coalesce({m.name}, 0::{m.dataType.simpleString()}) AS {m.name}"
            for m in measures
        ),
    )
