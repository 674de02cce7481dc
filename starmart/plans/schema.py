"""Dimension and fact table definitions for the star schema."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import StructType

from starmart.functions.dates import DateRange
from starmart.sources.staging import ITEMS, ORDER_TIMESTAMP_COLUMNS, PAYMENTS, Source

CALENDAR_SPAN = DateRange(date(2016, 1, 1), date(2019, 12, 31))

DATE_ROLES = tuple(ORDER_TIMESTAMP_COLUMNS)

# Stored facts are partitioned by purchase month (YYYYMM; 0 if the purchase date is missing).
MONTH_KEY = "month_key"


@dataclass(frozen=True)
class Dimension:
    name: str
    key: str
    business_id: str
    columns: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


@dataclass(frozen=True)
class Fact:
    """A fact table at the grain of its source key. ``cluster_by`` sorts each month partition."""

    name: str
    source: Source
    measure: str
    date_roles: tuple[str, ...]
    cluster_by: tuple[str, ...]
    columns: str

    @property
    def schema(self) -> StructType:
        """The storage schema: the declared columns plus the partition column."""
        return StructType.fromDDL(f"{self.columns}, {MONTH_KEY} int")


DIM_DATE = Dimension(
    "dim_date",
    key="date_key",
    business_id="full_date",
    columns="""date_key int, full_date date, year int, quarter int, month int, day int,
        week_of_year int, day_of_week int, day_name string, is_weekend boolean""",
)
DIM_CUSTOMER = Dimension(
    "dim_customer",
    key="customer_key",
    business_id="customer_unique_id",
    columns="""customer_key bigint, customer_unique_id string, customer_city string,
        customer_state string""",
)
DIM_PRODUCT = Dimension(
    "dim_product",
    key="product_key",
    business_id="product_id",
    columns="""product_key bigint, product_id string, product_category_name string,
        product_category_name_english string, product_weight_g int""",
)
DIM_SELLER = Dimension(
    "dim_seller",
    key="seller_key",
    business_id="seller_id",
    columns="seller_key bigint, seller_id string, seller_city string, seller_state string",
)
FACT_ITEMS = Fact(
    "fact_order_items",
    source=ITEMS,
    measure="price",
    date_roles=DATE_ROLES,
    cluster_by=("product_key", "purchase_date_key"),
    columns="""order_id string, order_item_id int, customer_key bigint, product_key bigint,
        seller_key bigint, purchase_date_key int, approved_date_key int, shipped_date_key int,
        delivered_date_key int, estimated_delivery_date_key int, order_status string,
        price decimal(10, 2), freight_value decimal(10, 2)""",
)
FACT_PAYMENTS = Fact(
    "fact_payments",
    source=PAYMENTS,
    measure="payment_value",
    date_roles=("purchase",),
    cluster_by=("purchase_date_key",),
    columns="""order_id string, payment_sequential int, customer_key bigint, purchase_date_key int,
        payment_type string, payment_installments int, payment_value decimal(10, 2)""",
)

MEMBER_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER)
DIMENSIONS = (DIM_DATE, *MEMBER_DIMENSIONS)
FACTS = (FACT_ITEMS, FACT_PAYMENTS)
