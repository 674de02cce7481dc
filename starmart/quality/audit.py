"""Audit a stored star schema row by row against the output expected from current staging data."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from starmart.concurrency import run_concurrently
from starmart.functions.measures import total
from starmart.operators.frames import named_columns, union_all, observe_metrics
from starmart.operators.joins import lookup
from starmart.plans import dimensions
from starmart.plans.conformed import (
    get_lines_with_valid_references,
    get_orders_with_person,
)
from starmart.plans.facts import with_date_keys
from starmart.plans.schema import (
    DIM_CUSTOMER,
    FACTS,
    MEMBER_DIMENSIONS,
    MONTH_KEY,
    Dimension,
    Fact,
)
from starmart.scratch import (
    HIGH_COMPRESSION_CODEC,
    Materialiser,
    materialize,
    temporary_folder,
)
from starmart.sources.staging import Staging
from starmart.sources.store import Snapshot

# Order lines are compared in blocks of this many sequence numbers, which spreads very large orders
# across tasks to avoid skew.
LINES_PER_BLOCK = 256


class AuditSummary(NamedTuple):
    """Audit metrics for one table. Monetary totals are set only for facts."""

    table_name: str
    findings: int
    stored_rows: int
    expected_rows: int
    stored_total: Decimal | None = None
    expected_total: Decimal | None = None

    def __str__(self) -> str:
        return ", ".join(f"{k}={v}" for k, v in self._asdict().items() if v is not None)


def audit_star(
    star: Snapshot, staging: Staging
) -> tuple[DataFrame, list[AuditSummary]]:
    """Return the mismatched rows of the facts and member dimensions, and a summary per table.

    Rows are matched on ``business_id`` and ``sequence_number`` (0 for dimensions). A ``finding`` is
    ``missing``, ``surplus`` (unexpected or duplicated) or ``changed`` (see ``changed_columns``).
    Comparisons are null-safe. Surrogate keys are not compared directly: a fact's keys are resolved
    to business IDs through the stored dimensions, and orphan keys resolve to null.
    """
    with temporary_folder(star.spark, "audit") as folder:
        pin = partial(materialize, folder=folder, codec=HIGH_COMPRESSION_CODEC)
        staging = staging.knowing(staging.find_repeats(pin))
        orders = pin(get_orders_with_person(staging))
        audits = [
            partial(_audit_dimension, star, d, staging, orders)
            for d in MEMBER_DIMENSIONS
        ]
        audits += [
            partial(_audit_fact, star, fact, staging, orders, pin) for fact in FACTS
        ]
        findings, summaries = zip(*run_concurrently(star.spark, audits), strict=True)
    return union_all(findings), list(summaries)


def _audit_dimension(
    star: Snapshot, dimension: Dimension, staging: Staging, orders: DataFrame
) -> tuple[DataFrame, AuditSummary]:
    if dimension is DIM_CUSTOMER:
        expected_df = dimensions.get_latest_person_locations(orders)
    else:
        expected_df = dimensions.DIMENSION_BUILDERS[dimension](staging)
    stored_df = star.read(dimension.name)
    key = dimension.business_id
    attributes = stored_df.drop(key, dimension.key).columns
    attribute_struct = _struct_expr(attributes)
    stored_by_key = stored_df.groupBy(key).agg(
        *named_columns(held=f"max({attribute_struct})", copies="count(*)")
    )
    joined_df = stored_by_key.join(
        expected_df.selectExpr(key, f"{attribute_struct} AS due"), key, "full"
    ).selectExpr(
        key, "held", "due", "coalesce(copies, 0) AS copies", "due IS NOT NULL AS is_due"
    )
    return _write_findings_and_summarise(
        dimension.name,
        joined_df,
        [key],
        {c: f"held.{c} <=> due.{c}" for c in attributes},
    )


def _audit_fact(
    star: Snapshot, fact: Fact, staging: Staging, orders: DataFrame, pin: Materialiser
) -> tuple[DataFrame, AuditSummary]:
    """Join stored and expected fact rows, then validate each distinct surrogate key once."""
    stored_df = star.read(fact.name).drop(MONTH_KEY)
    key = fact.source.key
    referenced_dims = [
        dimension
        for dimension in MEMBER_DIMENSIONS
        if dimension.key in stored_df.columns
    ]
    value_columns = stored_df.drop(
        *key, *(dimension.key for dimension in referenced_dims)
    ).columns
    compared_columns = [
        *value_columns,
        *(dimension.business_id for dimension in referenced_dims),
    ]

    lines = get_lines_with_valid_references(staging, fact.source, pin)
    lines = lines.select(*key, *(c for c in compared_columns if c in lines.columns))
    orders = with_date_keys(orders).select(
        key[0], *(c for c in compared_columns if c not in lines.columns)
    )
    expected_exprs = {
        c: f"line.{c}" if c in lines.columns else f"placed.{c}"
        for c in compared_columns
    }
    joined_df = pin(
        _join_stored_and_expected(stored_df, lines, orders, key, pin).selectExpr(
            *key,
            "copies",
            "line IS NOT NULL AND placed IS NOT NULL AS is_due",
            f"{expected_exprs[fact.measure]} AS due_money",
            *(f"held.{c} <=> {expected_exprs[c]} AS same_{c}" for c in value_columns),
            *(f"held.{dimension.key}" for dimension in referenced_dims),
            *(expected_exprs[dimension.business_id] for dimension in referenced_dims),
        )
    )

    match_conditions = {c: f"same_{c}" for c in value_columns}
    key_checks = [
        partial(pin, _find_mismatched_keys(joined_df, star, dimension))
        for dimension in referenced_dims
    ]
    for dimension, mismatched_keys in zip(
        referenced_dims, run_concurrently(star.spark, key_checks), strict=True
    ):
        joined_df = lookup(
            joined_df, mismatched_keys, dimension.key, "left", nulls_match=True
        )
        struct_column = dimension.name
        business_id = dimension.business_id
        match_conditions[business_id] = (
            f"{struct_column} IS NULL OR {struct_column}.stored_id <=> {business_id}"
        )
    findings, summary = _write_findings_and_summarise(
        fact.name,
        joined_df,
        key,
        match_conditions,
        expected_total=total("IF(is_due, due_money, NULL)"),
    )
    (stored_total,) = stored_df.agg(
        *named_columns(stored_total=total(fact.measure))
    ).first()
    return findings, summary._replace(stored_total=stored_total)


def _join_stored_and_expected(
    stored_df: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    key: Sequence[str],
    pin: Materialiser,
) -> DataFrame:
    """Join stored fact rows to their staged lines and orders, returning one row per key.

    Each row has the stored record (``held``), its count (``copies``), the staged ``line`` and the
    order (``placed``). All three inputs are partitioned by order and block, so each shuffles once.
    """
    order_id, sequence = key

    def pack_struct(df: DataFrame, key_columns: Sequence[str], alias: str) -> DataFrame:
        return df.selectExpr(
            *key_columns, f"{_struct_expr(df.drop(*key_columns).columns)} AS {alias}"
        )

    combined_df = (
        pack_struct(stored_df, key, "held")
        .unionByName(pack_struct(lines, key, "line"), allowMissingColumns=True)
        .selectExpr("*", f"coalesce({sequence} DIV {LINES_PER_BLOCK}, 0) AS block")
    )
    order_structs = pack_struct(orders, [order_id], "placed")
    extra_blocks = pin(
        combined_df.filter("block <> 0").select(order_id, "block").distinct()
    )
    order_blocks = order_structs.selectExpr("*", "0L AS block").unionByName(
        lookup(extra_blocks, order_structs, order_id)
    )
    return (
        combined_df.repartition(order_id, "block")
        .groupBy(order_id, "block", sequence)
        .agg(*named_columns(held="max(held)", copies="count(held)", line="max(line)"))
        .join(order_blocks, [order_id, "block"], "left")
    )


def _find_mismatched_keys(
    joined_df: DataFrame, star: Snapshot, dimension: Dimension
) -> DataFrame:
    """Return the surrogate keys that resolve to an unexpected business ID for at least one row.

    A struct named after the dimension holds the ``stored_id`` the key resolves to: the minimum if
    a corrupt dimension has several, or null if it has none.
    """
    key = dimension.key
    business_id = dimension.business_id
    id_bounds = named_columns(
        least_id=f"min({business_id})", greatest_id=f"max({business_id})"
    )
    expected_ids = (
        joined_df.filter("is_due AND copies = 1").groupBy(key).agg(*id_bounds)
    )
    stored_ids = (
        star.read(dimension.name)
        .groupBy(key)
        .agg(*named_columns(stored_id=f"min({business_id})"))
    )
    return (
        expected_ids.join(stored_ids, key, "left")
        .filter("NOT (least_id <=> stored_id AND greatest_id <=> stored_id)")
        .selectExpr(key, f"struct(stored_id) AS {dimension.name}")
    )


def _write_findings_and_summarise(
    table_name: str,
    joined_df: DataFrame,
    key: Sequence[str],
    match_conditions: Mapping[str, str],
    **totals: Column,
) -> tuple[DataFrame, AuditSummary]:
    """Materialize only the findings, collecting summary metrics in the same pass.

    ``joined_df`` has one row per key, with its stored row count (``copies``) and whether it is
    expected (``is_due``). ``match_conditions`` maps each column to its SQL equality predicate.
    """
    diff_exprs = ", ".join(
        f"IF({match_conditions[column]}, NULL, '{column}')"
        for column in sorted(match_conditions)
    )
    finding_expr = """CASE WHEN copies = 0 THEN IF(is_due, 'missing', NULL)
        WHEN NOT is_due OR copies > 1 THEN 'surplus'
        WHEN differing <> '' THEN 'changed' END AS finding"""
    compared_df = joined_df.selectExpr(
        "*", f"concat_ws(',', {diff_exprs}) AS differing"
    )
    metrics = named_columns(
        findings="count(finding)",
        stored_rows=total("copies", "bigint"),
        expected_rows="count(IF(is_due, 1, NULL))",
        **totals,
    )
    observed_df, get_metrics = observe_metrics(
        compared_df.selectExpr("*", finding_expr), metrics
    )

    business_id, sequence_number, *_ = *key, "0"
    findings = observed_df.filter("finding IS NOT NULL").selectExpr(
        f"'{table_name}' AS table_name",
        f"{business_id} AS business_id",
        f"{sequence_number} AS sequence_number",
        "finding",
        "IF(finding = 'changed', differing, NULL) AS changed_columns",
    )
    return materialize(findings, codec=HIGH_COMPRESSION_CODEC), AuditSummary(
        table_name, **get_metrics()
    )


def _struct_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(columns)})"
