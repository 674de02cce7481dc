"""Data quality test suites for the star schema."""

from starmart.functions.text import UNKNOWN
from starmart.plans.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    FACT_ITEMS,
    FACT_PAYMENTS,
    FACTS,
    Dimension,
    Fact,
)
from starmart.quality.assertions import (
    Assertion,
    grain,
    not_null,
    relationship,
    rule,
    unique,
)

UNTRANSLATED_CONDITION = f"product_category_name_english = '{UNKNOWN}' AND product_category_name <> '{UNKNOWN}'"


def _dimension_key_assertions(dimension: Dimension) -> list[Assertion]:
    keys = (dimension.key, dimension.business_id)
    return [test(dimension.name, key) for key in keys for test in (unique, not_null)]


def _nullable_foreign_key_assertion(
    fact: Fact, column: str, dimension: Dimension
) -> Assertion:
    return relationship(fact.name, column, dimension.name, dimension.key)


def _required_foreign_key_assertions(
    fact: Fact, column: str, dimension: Dimension
) -> list[Assertion]:
    return [
        not_null(fact.name, column),
        _nullable_foreign_key_assertion(fact, column, dimension),
    ]


def _order_line_assertions(fact: Fact) -> list[Assertion]:
    return [
        grain(fact.name, *fact.source.key),
        not_null(fact.name, "order_id"),
        *_required_foreign_key_assertions(fact, "customer_key", DIM_CUSTOMER),
    ]


_STRUCTURAL_ASSERTIONS = (
    *(
        test
        for dimension in DIMENSIONS
        for test in _dimension_key_assertions(dimension)
    ),
    *(test for fact in FACTS for test in _order_line_assertions(fact)),
    *_required_foreign_key_assertions(FACT_ITEMS, "product_key", DIM_PRODUCT),
    *_required_foreign_key_assertions(FACT_ITEMS, "seller_key", DIM_SELLER),
)

# Post-build tests for the models, which have no enforced constraints.
MODEL_TESTS = (
    *_STRUCTURAL_ASSERTIONS,
    not_null(DIM_PRODUCT.name, "product_category_name"),
    not_null(DIM_PRODUCT.name, "product_category_name_english"),
    rule(DIM_PRODUCT.name, "translated", UNTRANSLATED_CONDITION),
    *_required_foreign_key_assertions(FACT_ITEMS, "purchase_date_key", DIM_DATE),
    *_required_foreign_key_assertions(FACT_PAYMENTS, "purchase_date_key", DIM_DATE),
    _nullable_foreign_key_assertion(FACT_ITEMS, "delivered_date_key", DIM_DATE),
)

# Primary, unique and foreign key constraints that a database would enforce on the main warehouse.
WAREHOUSE_CONSTRAINTS = (
    *_STRUCTURAL_ASSERTIONS,
    *(not_null(fact.name, fact.source.sequence) for fact in FACTS),
    *(
        _nullable_foreign_key_assertion(fact, f"{role}_date_key", DIM_DATE)
        for fact in FACTS
        for role in fact.date_roles
    ),
)
