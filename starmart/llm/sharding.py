"""Assign rows to size-limited shards using extendible hashing (Fagin et al., 1979).

A row's address is the hash of its key and size. A bucket holds the addresses that share a prefix
and is split on the next bit only if it exceeds the byte limit. As the corpus grows, rows therefore
stay in their shard or move to one of its descendants, and all other shards keep their names.

The directory maps fixed-length prefixes to bucket depths and is computed from one pre-aggregated
histogram. Buckets that need longer prefixes get an additional directory level covering only those
buckets, so a few very large rows never double the whole directory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import named_columns, temp_column_name
from starmart.operators.joins import lookup
from starmart.operators.numbering import with_global_row_number
from starmart.scratch import materialize, temporary_folder

SHARD_BYTES = 16 * 2**20
ADDRESS_BITS = 62

# Broadcast directory levels with at most this many entries; larger levels use a regular join.
BROADCAST_ENTRIES = 2**20

# The first level uses this many more bits than uniformly distributed rows would need; each later
# level adds _FURTHER_BITS.
_SPARE_BITS = 2
_FURTHER_BITS = 12

_RESULTS = ("n_bytes", "shard", "depth", "oversized")


@dataclass(frozen=True)
class _DirectoryLevel:
    """``entries`` maps each occupied ``bits``-bit prefix (``cell``) to its ``bucket``, or null."""

    bits: int
    entries: DataFrame
    size: int
    unresolved: int
    overflowing: int

    def joinable(self, entries: DataFrame) -> DataFrame:
        return F.broadcast(entries) if self.size <= BROADCAST_ENTRIES else entries


def assign_shards(
    rows: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    size: str = "octet_length(text)",
) -> DataFrame:
    """Add ``n_bytes`` (the SQL expression ``size``), ``shard``, its ``depth`` and ``oversized``.

    A shard is named ``s`` plus its prefix bits and holds at most ``max_bytes``. Rows with the same
    key and size hash identically, so if they exceed the limit they fill overflow pages ``s01-0``,
    ``s01-1`` and so on. A row over the limit gets its own shard and is marked ``oversized``.
    Null sizes count as 0 and null keys are valid. Columns with the four output names are replaced.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be able to hold at least one byte")
    size_col, address_col, bucket_col = (
        temp_column_name(rows, name) for name in ("size", "address", "bucket")
    )
    with_size = rows.withColumn(size_col, F.expr(f"bigint(coalesce({size}, 0))"))
    address_hash = F.shiftrightunsigned(F.xxhash64(key, size_col), 64 - ADDRESS_BITS)
    with_address = with_size.withColumn(address_col, address_hash).drop(*_RESULTS)
    routed = with_address.withColumnRenamed(size_col, "n_bytes")
    levels = _build_directory(
        routed.select(F.col(address_col).alias("address"), "n_bytes"), max_bytes
    )

    level_cols = [f"{bucket_col}_{level.bits}" for level in levels]
    cell_col = temp_column_name(rows, "cell")
    for level, name in zip(levels, level_cols, strict=True):
        entries = level.joinable(level.entries.toDF(cell_col, name))
        routed = routed.withColumn(
            cell_col, F.expr(_prefix_sql(address_col, level.bits))
        )
        routed = lookup(routed, entries, cell_col, "left").drop(cell_col)
    routed = routed.withColumn(bucket_col, F.coalesce(*level_cols)).drop(*level_cols)

    prefix_expr = (
        f"substr(lpad(bin({address_col}), {ADDRESS_BITS}, '0'), 1, {bucket_col}.depth)"
    )
    shard_exprs = dict(shard=f"'s' || {prefix_expr}", depth=f"{bucket_col}.depth")
    assigned = routed.select(
        "*", *named_columns(**shard_exprs, oversized=f"n_bytes > {max_bytes}")
    )
    if any(level.overflowing for level in levels):
        overflows = F.col(bucket_col).overflows
        pages = _assign_pages(assigned.filter(overflows), address_col, max_bytes)
        assigned = assigned.filter(~overflows).unionByName(pages)
    return assigned.drop(address_col, bucket_col)


def write_shards(assigned: DataFrame, folder: str) -> DataFrame:
    """Write one Parquet file per shard under the new ``folder`` and read the result back."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(folder)
    return assigned.sparkSession.read.schema(assigned.schema).parquet(folder)


def _prefix_sql(address_col: str, bits: int) -> str:
    return f"shiftright({address_col}, {ADDRESS_BITS - bits})"


def _build_directory(addresses: DataFrame, max_bytes: int) -> list[_DirectoryLevel]:
    with temporary_folder(addresses.sparkSession, "addresses") as folder:
        pending = materialize(addresses, folder)
        total_bytes = pending.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
        bits = min(ADDRESS_BITS, (total_bytes // max_bytes).bit_length() + _SPARE_BITS)
        levels = [_build_level(pending, 0, bits, max_bytes)]
        while (parent := levels[-1]).unresolved:
            unresolved = parent.joinable(
                parent.entries.filter("bucket IS NULL").select("cell")
            )
            cells = pending.withColumn(
                "cell", F.expr(_prefix_sql("address", parent.bits))
            )
            pending = materialize(
                lookup(cells, unresolved, "cell", "left_semi").drop("cell"), folder
            )
            bits = min(ADDRESS_BITS, parent.bits + _FURTHER_BITS)
            levels.append(_build_level(pending, parent.bits + 1, bits, max_bytes))
    return levels


def _build_level(
    addresses: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> _DirectoryLevel:
    """Map each cell to the shortest prefix whose rows fit in ``max_bytes`` or share one address."""
    cells = addresses.groupBy(F.expr(f"{_prefix_sql('address', bits)} AS cell")).agg(
        *named_columns(
            n_bytes="sum(n_bytes)",
            n_rows="count(*)",
            low="min(address)",
            high="max(address)",
        )
    )
    prefixes = cells.selectExpr("*", f"explode(sequence({min_depth}, {bits})) AS depth")
    prefixes = prefixes.selectExpr("*", f"shiftright(cell, {bits} - depth) AS prefix")
    buckets = prefixes.groupBy("depth", "prefix").agg(
        *named_columns(
            unsplit=f"sum(n_bytes) <= {max_bytes} OR min(low) = max(high)",
            overflows=f"sum(n_bytes) > {max_bytes} AND sum(n_rows) > 1",
        )
    )
    entries = materialize(
        lookup(prefixes.select("cell", "depth", "prefix"), buckets, ["depth", "prefix"])
        .groupBy("cell")
        .agg(
            *named_columns(
                bucket="min(struct(depth, overflows)) FILTER (WHERE unsplit)"
            )
        )
    )
    count_exprs = "count(*)", "count_if(bucket IS NULL)", "count_if(bucket.overflows)"
    return _DirectoryLevel(bits, entries, *entries.selectExpr(*count_exprs).first())


def _assign_pages(rows: DataFrame, address_col: str, max_bytes: int) -> DataFrame:
    """Pack rows with the same address, and therefore the same size, into overflow pages."""
    row_number_col = temp_column_name(rows, "number")
    first_row_col = temp_column_name(rows, "first")
    numbered = with_global_row_number(
        rows.select(address_col, F.struct("*").alias("row")),
        [address_col],
        row_number_col,
    )
    first_rows = numbered.groupBy(address_col).agg(
        F.min(row_number_col).alias(first_row_col)
    )
    page_expr = (
        f"({row_number_col} - {first_row_col}) DIV greatest(1, {max_bytes} DIV n_bytes)"
    )
    return (
        lookup(numbered, first_rows, address_col)
        .select("row.*", row_number_col, first_row_col)
        .withColumn("shard", F.expr(f"shard || '-' || {page_expr}"))
        .drop(row_number_col, first_row_col)
    )
