"""Deduplication and top-k selection within groups."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.scratch import Materialiser

# Maximum number of duplicate key hashes (8 bytes each) to broadcast.
MAX_BROADCAST_REPEATS = 3_000_000


def desc_nulls_last(*columns: str) -> list[str]:
    """Return SQL sort expressions for descending order with nulls last."""
    return [f"{column} DESC NULLS LAST" for column in columns]


def _over_clause(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``; null keys form their own group.

    Spark applies the limit before the shuffle too, so a hot key sends one row per input partition.
    """
    ranked = df.selectExpr("*", f"row_number() {_over_clause(keys, order_by)} AS _rank")
    return ranked.filter("_rank = 1").drop("_rank")


@dataclass(frozen=True)
class DuplicateKeyHashes:
    """Hashes of a table's duplicate keys, reusable for any subset of its rows.

    A hash collision makes a unique key look like a duplicate, which does not affect results.
    """

    keys: Sequence[str]
    hashes: DataFrame
    count: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], materialize: Materialiser
    ) -> Self:
        """Eagerly scan ``df`` for duplicate keys, shuffling only one hash per key."""
        counts = df.groupBy(F.xxhash64(*keys).alias("_repeated")).count()
        hashes = materialize(counts.filter("count > 1").drop("count"))
        return cls(keys, hashes, hashes.count())

    def first_per_key(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Deduplicate a scan like :func:`first_per_key`, shuffling only rows with duplicate keys.

        Falls back to a full shuffle if there are too many duplicate keys to broadcast.
        """
        if not self.count:
            return df
        if self.count > MAX_BROADCAST_REPEATS:
            return first_per_key(df, self.keys, order_by)
        hashes = F.broadcast(self.hashes)
        is_duplicate = F.xxhash64(*self.keys) == F.col("_repeated")
        deduplicated = first_per_key(
            df.join(hashes, is_duplicate, "left_semi"), self.keys, order_by
        )
        return df.join(hashes, is_duplicate, "left_anti").unionByName(deduplicated)


def mark_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag: str
) -> DataFrame:
    """Keep every row of a table scan and flag the one that :func:`first_per_key` would pick.

    Rows are first ranked within their input partition. Only each partition's top row per key is
    ranked globally in one task, so the remaining rows of a hot key stay distributed.
    """
    local_window = _over_clause([*keys, "_origin"], order_by)
    global_window = _over_clause([*keys, "IF(_won_heat, -1, _origin)"], order_by)
    return (
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .selectExpr("*", f"row_number() {local_window} = 1 AS _won_heat")
        .selectExpr("*", f"_won_heat AND row_number() {global_window} = 1 AS {flag}")
        .drop("_origin", "_won_heat")
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    measure: str,
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return rows with the top ``k`` distinct values of ``measure`` per group, including ties."""
    rank_expr = (
        f"dense_rank() {_over_clause(group_by, desc_nulls_last(measure))} AS {rank_col}"
    )
    return df.selectExpr("*", rank_expr).filter(f"{rank_col} <= {k}")
