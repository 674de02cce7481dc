"""Test that data quality assertions count failures correctly and strict audits fail the job."""

import pytest

from starmart.errors import CheckFailed
from starmart.plans.dimensions import build_stable_keys
from starmart.quality.assertions import (
    count_failures,
    grain,
    not_null,
    relationship,
    rule,
    unique,
)
from starmart.quality.profiles import audit_casts
from tests.support import item, collect_sorted_rows


def test_counts_failures_for_each_assertion_type(table):
    lines = [(1, 1), (1, 1), (1, 1), (None, 9), (None, 9), (2, None), (3, 8)]
    parents_df = table("id long", [(1,), (1,)])
    tables = {"lines": table("id int, parent int", lines), "parents": parents_df}
    expected_failures = {
        unique("lines", "id"): 1,
        not_null("lines", "id"): 2,
        grain("lines", "id", "parent"): 2,
        relationship("lines", "parent", "parents", "id"): 3,
        rule("lines", "small_parent", "parent > 8"): 2,
    }
    passing_assertions = [
        not_null("parents", "id"),
        relationship("parents", "id", "lines", "id"),
    ]
    assert (
        count_failures([*passing_assertions, *expected_failures], tables.get)
        == expected_failures
    )


def test_strict_cast_audit_error_includes_column_and_value(staged):
    assert audit_casts(staged(), strict=True).count() == 12
    with pytest.raises(CheckFailed, match="raw_order_items.price = '12,90'"):
        audit_casts(staged(raw_order_items=[item("o1", price="12,90")]), strict=True)


def test_stable_keys_are_unchanged_by_inserts_and_updates(staged):
    seller_ids = ["S1", "s1 ", "", "a", "p1", "s1"]
    before = collect_sorted_rows(build_stable_keys(staged()))
    after = collect_sorted_rows(
        build_stable_keys(
            staged(raw_sellers=[(i, "moved", None, "s.csv") for i in seller_ids])
        )
    )
    expected_members = [
        ("customer", "ann"),
        ("product", "p1"),
        ("product", "p2"),
        ("seller", "s1"),
    ]
    assert [row[:2] for row in before] == expected_members
    assert set(before) < set(after)
    assert len({key for _, _, key in after}) == len(after) == 3 + len(seller_ids)
