"""Write-audit-publish (WAP): a load becomes visible to readers only after it passes its audits."""

import logging
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.concurrency import run_concurrently
from starmart.errors import CheckFailed
from starmart.functions.measures import total
from starmart.operators.frames import create_literal_df, named_columns
from starmart.plans import dimensions, facts
from starmart.plans.conformed import get_current_lines, get_orders_with_person
from starmart.plans.mart import StagedMart
from starmart.plans.schema import DIM_CUSTOMER, FACT_PAYMENTS, FACTS, Fact
from starmart.quality.assertions import require_all_passed, evaluate_assertions
from starmart.quality.profiles import audit_casts
from starmart.quality.suites import WAREHOUSE_CONSTRAINTS
from starmart.scratch import materialize
from starmart.sources.staging import PAYMENTS, Staging
from starmart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

# Validates a written but unpublished star schema, raising CheckFailed to block publication.
Audit = Callable[[Snapshot, Staging], None]

_ATTEMPT_SCHEMA = """run_number int, written_rows bigint, written_value decimal(20, 2),
    passed boolean, published_run int, published_rows bigint"""


class Totals(NamedTuple):
    rows: int
    value: Decimal


class PublishAttempt(NamedTuple):
    """The totals written by one run, its audit result and the published state after it."""

    run_number: int
    written_rows: int
    written_value: Decimal
    passed: bool
    published_run: int | None
    published_rows: int | None


def _compute_totals(df: DataFrame, fact: Fact) -> Totals:
    return Totals(
        *df.agg(*named_columns(rows="count(*)", value=total(fact.measure))).first()
    )


def compute_expected_totals(staging: Staging, fact: Fact) -> Totals:
    """Compute the expected row count and measure total of ``fact`` without any stored dimension."""
    return _compute_totals(StagedMart(staging).facts(fact, [fact.measure]), fact)


def _validate_totals(actual: Totals, expected: Totals, fact: Fact) -> None:
    if actual != expected:
        raise CheckFailed(
            f"{fact.name} holds {actual.rows} rows worth {actual.value}, "
            f"but staging has {expected.rows} worth {expected.value}"
        )


def audit_totals(star: Snapshot, staging: Staging) -> None:
    """Reconcile each fact's row count and measure total against the qualifying staging rows."""
    for fact in FACTS:
        _validate_totals(
            _compute_totals(star.read(fact.name), fact),
            compute_expected_totals(staging, fact),
            fact,
        )


def audit_constraints(star: Snapshot, staging: Staging) -> None:
    """Check the written star schema's primary key, unique and foreign key constraints."""
    require_all_passed(evaluate_assertions(WAREHOUSE_CONSTRAINTS, star))


def audit_values(star: Snapshot, staging: Staging) -> None:
    """Check that every staged value can be cast, so that none was silently loaded as null."""
    audit_casts(staging, strict=True)


AUDITS: dict[str, Audit] = {
    "totals": audit_totals,
    "constraints": audit_constraints,
    "values": audit_values,
}


def build_payment_tables(staging: Staging) -> dict[str, DataFrame]:
    """Build the payment fact and the dimension it references; they must be published together."""
    orders_df = materialize(get_orders_with_person(staging, FACT_PAYMENTS.date_roles))
    tables = {
        DIM_CUSTOMER.name: dimensions.assign_surrogate_keys(
            dimensions.get_latest_person_locations(orders_df), DIM_CUSTOMER
        )
    }
    payments_df = facts.payment_fact(
        get_current_lines(staging, PAYMENTS), orders_df, tables.__getitem__
    )
    return tables | {FACT_PAYMENTS.name: payments_df}


def write_audit_publish(
    store: TableStore,
    run_number: int,
    tables: Mapping[str, DataFrame],
    fact: Fact,
    expected: Totals,
) -> PublishAttempt:
    """Write ``tables`` as a new version; publish it only if ``fact`` has the ``expected`` totals."""
    try:
        with store.transaction() as load:
            run_concurrently(
                store.spark, [partial(load.replace, *table) for table in tables.items()]
            )
            actual = _compute_totals(load.read(fact.name), fact)
            _validate_totals(actual, expected, fact)
            load.notes["run_number"] = run_number
    except CheckFailed as error:
        log.error("run %d is not published: %s", run_number, error)
    snapshot = store.snapshot()
    published_rows = (
        snapshot.read(fact.name).count() if fact.name in snapshot.tables else None
    )
    published_run = snapshot.notes.get("run_number")
    return PublishAttempt(
        run_number, *actual, actual == expected, published_run, published_rows
    )


def attempts_to_df(
    spark: SparkSession, attempts: Sequence[PublishAttempt]
) -> DataFrame:
    """Return a DataFrame with one row per publish attempt."""
    return create_literal_df(spark, attempts, _ATTEMPT_SCHEMA)
