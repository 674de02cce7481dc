"""Declarative data quality tests, evaluated in a batch.

Tests of the same type share a plan: one scan per table for all row tests, one shuffle for all
uniqueness tests and one join for all relationship tests, regardless of how many are declared.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from starmart.errors import CheckFailed
from starmart.operators.frames import create_literal_df, union_all
from starmart.operators.joins import lookup
from starmart.sources.store import Snapshot, TableReader

WHOLE_ROW = "*"
RESULT_SCHEMA = (
    "model string, column_name string, test string, failures bigint, passed boolean"
)


@dataclass(frozen=True)
class Assertion:
    """A data quality test, identified in the results by its model, column and test type."""

    model: str
    column_name: str
    test: str


@dataclass(frozen=True)
class RowAssertion(Assertion):
    violation: str


@dataclass(frozen=True)
class UniquenessAssertion(Assertion):
    columns: tuple[str, ...]
    skip_nulls: bool


@dataclass(frozen=True)
class RelationshipAssertion(Assertion):
    parent: str
    parent_column: str


def not_null(model: str, column: str) -> Assertion:
    """Create a test that fails once per row in which ``column`` is null."""
    return RowAssertion(model, column, "not_null", f"{column} IS NULL")


def rule(model: str, name: str, violation: str) -> Assertion:
    """Create a test that fails once per row matching the SQL predicate ``violation``."""
    return RowAssertion(model, WHOLE_ROW, name, violation)


def unique(model: str, column: str) -> Assertion:
    """Create a test that fails once per duplicated non-null value."""
    return UniquenessAssertion(model, column, "unique", (column,), skip_nulls=True)


def grain(model: str, *columns: str) -> Assertion:
    """Create a test that fails once per duplicated combination of ``columns`` (null-safe)."""
    return UniquenessAssertion(model, WHOLE_ROW, "grain", columns, skip_nulls=False)


def relationship(model: str, column: str, parent: str, parent_column: str) -> Assertion:
    """Create a test that fails once per row whose non-null ``column`` is not in the parent."""
    return RelationshipAssertion(model, column, "relationships", parent, parent_column)


def _union_selects(
    tables: TableReader, projections: Iterable[tuple[str, str]]
) -> DataFrame:
    """Union the results of ``(table, select list)`` projections, scanning each table once."""
    structs_by_table = defaultdict(list)
    for table, select_list in dict.fromkeys(projections):
        structs_by_table[table].append(f"struct({select_list})")
    return union_all(
        tables(table).selectExpr(f"inline(array({', '.join(structs)}))")
        for table, structs in structs_by_table.items()
    )


def _align_key_columns(
    tables: TableReader, keys: Sequence[tuple[str, Sequence[str]]]
) -> list[str]:
    """Build union-compatible select lists for ``(table, columns)`` keys, keeping values typed.

    The shared schema has one slot per data type and position. Slots unused by a key are null.
    """
    slots_per_key = []
    for table, columns in keys:
        dtypes, type_counts, slots = dict(tables(table).dtypes), Counter(), {}
        for column in columns:
            dtype = "bigint" if dtypes[column].endswith("int") else dtypes[column]
            type_counts[dtype] += 1
            slots[dtype, type_counts[dtype]] = column
        slots_per_key.append(slots)
    all_slots = sorted({slot for slots in slots_per_key for slot in slots})
    return [
        ", ".join(
            f"{slots.get(slot, 'NULL')}::{slot[0]} AS _{n}"
            for n, slot in enumerate(all_slots)
        )
        for slots in slots_per_key
    ]


# Each evaluator takes tests of one type, keyed by ID, and returns ``(id, failures)`` rows to sum.


def _count_row_violations(
    tables: TableReader, tests: dict[int, RowAssertion]
) -> DataFrame:
    projections = [
        (test.model, f"{test_id} AS id, count_if({test.violation}) AS failures")
        for test_id, test in tests.items()
    ]
    return _union_selects(tables, projections)


def _find_duplicate_values(
    tables: TableReader, tests: dict[int, UniquenessAssertion]
) -> DataFrame:
    key_selects = _align_key_columns(
        tables, [(t.model, t.columns) for t in tests.values()]
    )
    projections = []
    for (test_id, test), key_select in zip(tests.items(), key_selects, strict=True):
        predicate = f"{test.columns[0]} IS NOT NULL" if test.skip_nulls else "true"
        projections.append(
            (test.model, f"{test_id} AS id, {key_select}, {predicate} AS counted")
        )
    keys = _union_selects(tables, projections).filter("counted").drop("counted")
    return (
        keys.groupBy(keys.columns)
        .count()
        .filter("count > 1")
        .selectExpr("id", "1L AS failures")
    )


def _find_orphan_keys(
    tables: TableReader, tests: dict[int, RelationshipAssertion]
) -> DataFrame:
    targets = list(
        dict.fromkeys((test.parent, test.parent_column) for test in tests.values())
    )
    column_refs = [
        *targets,
        *((test.model, test.column_name) for test in tests.values()),
    ]
    key_selects = dict(
        zip(
            column_refs,
            _align_key_columns(tables, [(t, [c]) for t, c in column_refs]),
            strict=True,
        )
    )
    child_projections = []
    for test_id, test in tests.items():
        target_id = targets.index((test.parent, test.parent_column))
        target_expr = f"IF({test.column_name} IS NULL, NULL, {target_id}) AS target"
        key_select = key_selects[test.model, test.column_name]
        child_projections.append(
            (test.model, f"{test_id} AS id, {key_select}, {target_expr}")
        )
    parent_projections = [
        (ref[0], f"{key_selects[ref]}, {n} AS target") for n, ref in enumerate(targets)
    ]
    parent_keys = _union_selects(tables, parent_projections).distinct()
    child_keys = (
        _union_selects(tables, child_projections)
        .dropna(subset="target")
        .groupBy("id", *parent_keys.columns)
        .count()
    )
    orphan_keys = lookup(
        child_keys, parent_keys, parent_keys.columns, "left_anti", nulls_match=True
    )
    return orphan_keys.selectExpr("id", "count AS failures")


_EVALUATORS = {
    RowAssertion: _count_row_violations,
    UniquenessAssertion: _find_duplicate_values,
    RelationshipAssertion: _find_orphan_keys,
}


def count_failures(
    tests: Sequence[Assertion], tables: TableReader
) -> dict[Assertion, int]:
    """Run ``tests`` eagerly and return the failure count of each failed test."""
    if not tests:
        return {}
    tables = cache(tables)
    failures_df = union_all(
        evaluator(tables, tests_of_type)
        for test_type, evaluator in _EVALUATORS.items()
        if (
            tests_of_type := {
                n: test for n, test in enumerate(tests) if isinstance(test, test_type)
            }
        )
    )
    totals = failures_df.groupBy("id").sum("failures").collect()
    return {tests[n]: failures for n, failures in sorted(totals) if failures}


def evaluate_assertions(tests: Sequence[Assertion], snapshot: Snapshot) -> DataFrame:
    """Run ``tests`` against a stored snapshot and return one result row per test."""
    failed = count_failures(tests, snapshot.read)
    results = [
        (t.model, t.column_name, t.test, failed.get(t, 0), t not in failed)
        for t in tests
    ]
    return create_literal_df(snapshot.spark, results, RESULT_SCHEMA)


def require_all_passed(results: DataFrame) -> DataFrame:
    """Return ``results`` (one row per check), or raise ``CheckFailed`` listing any failures."""
    failed = results.filter("NOT passed").drop("passed").collect()
    if failed:
        messages = (
            ", ".join(f"{k}={v}" for k, v in row.asDict().items()) for row in failed
        )
        raise CheckFailed("; ".join(messages), results)
    return results
