"""Source definitions and their staging tables, which store every column as a string."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.errors import SourceError
from starmart.filesystem import FileSystem
from starmart.functions.casts import (
    ColumnParser,
    is_integer,
    read_integer,
    read_money,
    read_rounded_integer,
    read_time,
    strict,
)
from starmart.functions.text import is_blank
from starmart.operators.joins import find_skewed_keys, lookup
from starmart.operators.ranking import (
    DuplicateKeyHashes,
    first_per_key,
    desc_nulls_last,
)
from starmart.scratch import Materialiser
from starmart.settings import dataset_name
from starmart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

SOURCE_FILE = "_source_file"

# Default cutoff for incremental jobs: exports from this month onwards are treated as new.
INCREMENT_MONTH = "2018-01"


@dataclass(frozen=True, eq=False)
class Source:
    """A source table definition: its key (an id and optional sequence number) and attributes.

    ``readers`` maps each non-string column to its parser.
    """

    name: str
    id: str
    attributes: tuple[str, ...]
    sequence: str | None = None
    readers: Mapping[str, ColumnParser] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def key(self) -> tuple[str, ...]:
        return (self.id, self.sequence) if self.sequence else (self.id,)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.attributes

    @property
    def schema(self) -> str:
        """The staging schema: every column as a string, followed by the source file column."""
        return ", ".join(f"{column} string" for column in (*self.columns, SOURCE_FILE))


# The five order timestamp columns, keyed by their role in the star schema.
ORDER_TIMESTAMP_COLUMNS = {
    "purchase": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
    "estimated_delivery": "order_estimated_delivery_date",
}

ORDERS = Source(
    "orders",
    id="order_id",
    attributes=("customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS.values()),
    readers=dict.fromkeys(ORDER_TIMESTAMP_COLUMNS.values(), read_time),
)
ITEMS = Source(
    "order_items",
    id="order_id",
    sequence="order_item_id",
    attributes=("product_id", "seller_id", "price", "freight_value"),
    readers={
        "order_item_id": read_integer,
        "price": read_money,
        "freight_value": read_money,
    },
)
PAYMENTS = Source(
    "order_payments",
    id="order_id",
    sequence="payment_sequential",
    attributes=("payment_type", "payment_installments", "payment_value"),
    readers={
        "payment_sequential": read_integer,
        "payment_installments": read_integer,
        "payment_value": read_money,
    },
)
REVIEWS = Source(
    "order_reviews",
    id="review_id",
    attributes=("order_id", "review_score", "review_created_at", "review_comment"),
    readers={"review_score": read_integer, "review_created_at": read_time},
)
CUSTOMERS = Source(
    "customers",
    id="customer_id",
    attributes=("customer_unique_id", "customer_city", "customer_state"),
)
PRODUCTS = Source(
    "products",
    id="product_id",
    attributes=("product_category_name", "product_weight_g"),
    readers={"product_weight_g": read_rounded_integer},
)
SELLERS = Source("sellers", id="seller_id", attributes=("seller_city", "seller_state"))
TRANSLATIONS = Source(
    "category_translation",
    id="product_category_name",
    attributes=("product_category_name_english",),
)

MASTER_SOURCES = (CUSTOMERS, PRODUCTS, SELLERS)
MONTHLY_SOURCES = (ORDERS, ITEMS, PAYMENTS)
STAR_SOURCES = (*MONTHLY_SOURCES, *MASTER_SOURCES, TRANSLATIONS)
ALL_SOURCES = (*STAR_SOURCES, REVIEWS)


def filter_valid_keys(df: DataFrame, source: Source) -> DataFrame:
    """Keep the rows with a valid key and cast the sequence number to an integer."""
    df = df.filter(f"{source.id} IS NOT NULL")
    if not source.sequence:
        return df
    sequence_number = F.expr(f"try_cast({source.sequence} AS int)")
    return df.filter(is_integer(source.sequence)).withColumn(
        source.sequence, sequence_number
    )


def deduplication_order(attributes: Sequence[str]) -> list[str]:
    """Return the sort order for duplicates: latest export first, then each attribute descending."""
    return desc_nulls_last(SOURCE_FILE, *attributes)


def get_current_rows(
    df: DataFrame,
    source: Source,
    required_columns: Sequence[str] | None = None,
    duplicate_keys: DuplicateKeyHashes | None = None,
) -> DataFrame:
    """Deduplicate resent and corrected rows, returning the current row for each key.

    Attributes after the last required one only break ties between rows that match on all
    ``required_columns``, so they are neither read nor shuffled. If the source's ``duplicate_keys``
    are provided, rows with a unique key skip the shuffle.
    """
    attributes = source.attributes
    if required_columns is not None:
        positions = (
            pos for pos, name in enumerate(attributes, 1) if name in required_columns
        )
        attributes = attributes[: max(positions, default=0)]
    pruned_df = filter_valid_keys(
        df.selectExpr(*source.key, *attributes, SOURCE_FILE), source
    )
    if duplicate_keys is not None:
        return duplicate_keys.first_per_key(pruned_df, deduplication_order(attributes))
    return first_per_key(pruned_df, source.key, deduplication_order(attributes))


def _conform_to_schema(df: DataFrame, source: Source, verify: bool) -> DataFrame:
    if missing_columns := [
        column for column in source.columns if column not in df.columns
    ]:
        message = f"{source.table} lacks its declared columns {missing_columns}"
        if verify:
            raise SourceError(message)
        log.warning(message)
    columns = [
        f"string(NULL) AS {c}" if c in missing_columns else c for c in source.columns
    ]
    return df.selectExpr(*columns, SOURCE_FILE)


class Staging:
    """Lazily opened staging tables, indexed by source: ``staging[ORDERS]``.

    In plain Parquet tables, exports are named ``<source>_<month>.csv`` and customer, product and
    seller ids are unique. ``landed`` exports are in date-prefixed folders and may contain
    duplicates of any id.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read: Callable[[Source], DataFrame],
        landed: bool,
        duplicate_keys: Mapping[Source, DuplicateKeyHashes] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.landed = landed
        self._read = read
        self._repeats = duplicate_keys or {}
        self._opened: dict[Source, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str, verify: bool = False) -> "Staging":
        """Open a store of landed exports, or a folder of ``raw_<source>.parquet`` tables.

        Declared columns missing from a table are read as null. With ``verify``, the star schema's
        seven sources are validated eagerly, and a missing column raises an error.
        """
        return cls.of_version(TableStore(spark, folder).snapshot(), verify)

    @classmethod
    def of_version(cls, snapshot: Snapshot, verify: bool = False) -> "Staging":
        """Like :meth:`open`, for a specific snapshot of the folder."""
        spark, folder = snapshot.spark, snapshot.root

        def read_source(source: Source) -> DataFrame:
            path = f"{folder}/{source.table}.parquet"
            if snapshot.tables:
                landed_df = snapshot.read(f"{dataset_name(spark)}_{source.name}")
                return _conform_to_schema(landed_df, source, verify)
            if verify:
                return _conform_to_schema(spark.read.parquet(path), source, verify)
            return spark.read.schema(source.schema).parquet(path)

        staging = cls(spark, folder, read_source, landed=bool(snapshot.tables))
        if verify:
            run_concurrently(
                spark, [partial(staging.__getitem__, source) for source in STAR_SOURCES]
            )
        return staging

    def __getitem__(self, source: Source) -> DataFrame:
        """Return all staged rows of a source, including duplicates."""
        if source not in self._opened:
            self._opened[source] = self._read(source)
        return self._opened[source]

    def location(self) -> str:
        """Return the fully qualified folder path, which stays valid across sessions."""
        return FileSystem(self.spark, self.folder).qualified(self.folder)

    def current(
        self, source: Source, required_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current row for each key; see :func:`get_current_rows`."""
        if self._holds_ids_once(source):
            return self[source]
        return get_current_rows(
            self[source], source, required_columns, self._repeats.get(source)
        )

    def find_repeats(
        self, materialiser: Materialiser, sources: Sequence[Source] = MONTHLY_SOURCES
    ) -> dict[Source, DuplicateKeyHashes]:
        """Eagerly scan ``sources`` for duplicate keys."""

        def find_duplicates(source: Source) -> DuplicateKeyHashes:
            return DuplicateKeyHashes.find(
                filter_valid_keys(self[source], source), source.key, materialiser
            )

        duplicate_keys = run_concurrently(
            self.spark, [partial(find_duplicates, source) for source in sources]
        )
        return dict(zip(sources, duplicate_keys, strict=True))

    def knowing(self, duplicate_keys: Mapping[Source, DuplicateKeyHashes]) -> "Staging":
        """Return a view where :meth:`current` shuffles only the keys from :meth:`find_repeats`."""
        return Staging(
            self.spark, self.folder, self.__getitem__, self.landed, duplicate_keys
        )

    def ids(self, source: Source) -> DataFrame:
        """Return the distinct non-null ids of a source."""
        ids_df = self[source].selectExpr(source.id)
        return ids_df if self._holds_ids_once(source) else ids_df.dropna().distinct()

    @cached_property
    def crowded_orders(self) -> DataFrame | None:
        """Skewed order keys, which have so many staged rows that joins on them must be tiled."""
        return find_skewed_keys(self[ORDERS], ORDERS.id)

    def before(self, month: str) -> "Staging":
        """Return a view of staging before the exports of ``month`` (YYYY-MM) arrived."""
        return self.changed(lambda source, df: df.filter(self._older(source, month)))

    def since(self, month: str) -> "Staging":
        """Return a view of the rows exported in ``month`` (YYYY-MM) or later."""
        return self.changed(
            lambda source, df: df.filter(~self._older(source, month)), ALL_SOURCES
        )

    def of_orders(self, order_ids_df: DataFrame) -> "Staging":
        """Filter orders, items and payments to the given distinct ``order_id`` values."""
        return self.changed(
            lambda _, df: lookup(df, order_ids_df, "order_id", "left_semi")
        )

    def of_customers(self, customer_ids_df: DataFrame) -> "Staging":
        """Filter the customers source to the given distinct ``customer_id`` values."""
        return self.changed(
            lambda _, df: lookup(df, customer_ids_df, "customer_id", "left_semi"),
            [CUSTOMERS],
        )

    def strict(self, allow_blank: bool = True) -> "Staging":
        """Return a view that fails the job reading it if a typed value cannot be parsed."""

        def validate_types(source: Source, df: DataFrame) -> DataFrame:
            for column, parser in source.readers.items():
                df = df.filter(
                    strict(parser, column, allow_blank).isNull() == is_blank(column)
                )
            return df

        return self.changed(validate_types, ALL_SOURCES)

    def changed(
        self,
        transform: Callable[[Source, DataFrame], DataFrame],
        sources: Sequence[Source] = MONTHLY_SOURCES,
    ) -> "Staging":
        """Return a view with ``transform`` applied to each of ``sources``."""

        def read_source(source: Source) -> DataFrame:
            return (
                transform(source, self[source]) if source in sources else self[source]
            )

        return Staging(self.spark, self.folder, read_source, self.landed)

    def _holds_ids_once(self, source: Source) -> bool:
        return source in MASTER_SOURCES and not self.landed

    def _older(self, source: Source, month: str) -> Column:
        return F.col(SOURCE_FILE) < (month if self.landed else f"{source.name}_{month}")
