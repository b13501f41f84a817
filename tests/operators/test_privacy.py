"""Tests for the privacy operators. All email addresses and phone numbers are synthetic."""

import pytest

from martspark.functions.masking import keep_first
from martspark.operators import privacy
from tests.helpers import get_physical_plan, collect_sorted_rows


@pytest.fixture
def sales(frame):
    return frame(
        [(1, "north", "Ann"), (2, "south", "Bo"), (3, None, "Cy")],
        "id int, region string, name string",
    )


@pytest.fixture
def entitlements(frame):
    grants = [
        ("boss", "north", None),
        ("boss", "north", []),
        ("analyst", None, []),
        ("analyst", "south", ["name"]),
    ]
    return frame(grants, "role_name string, scope string, hidden_columns array<string>")


def test_duplicate_and_overlapping_entitlements_do_not_duplicate_rows(
    sales, entitlements
):
    extracts_df = privacy.build_role_extracts(sales, entitlements, "region")
    assert collect_sorted_rows(extracts_df) == [
        ("analyst", 1, "north", None),
        ("analyst", 2, "south", None),
        ("analyst", 3, None, None),
        ("boss", 1, "north", "Ann"),
    ]
    assert "NestedLoop" not in get_physical_plan(extracts_df)


def test_role_extract_drops_hidden_columns(sales, entitlements):
    assert privacy.build_role_extract(
        sales, entitlements, "region", "analyst"
    ).columns == ["id", "region"]
    assert collect_sorted_rows(
        privacy.build_role_extract(sales, entitlements, "region", "boss")
    ) == [(1, "north", "Ann")]


def test_role_extract_is_empty_without_entitlements(sales, entitlements):
    assert privacy.build_role_extract(sales, entitlements, "region", "guest").isEmpty()


def test_masking_drops_columns_without_policy(sales):
    masked_df = privacy.mask_columns(
        sales, {"id": privacy.unmasked, "name": keep_first}
    )
    assert collect_sorted_rows(masked_df) == [(1, "A**"), (2, "B*"), (3, "C*")]


def test_pii_scan_searches_entire_value_and_counts_each_value_once(frame):
    text_with_trailing_pii = (
        "word\n" * 50_000 + "A@B.EXAMPLE or c@d.example, +999 500-1234"
    )
    notes_df = frame(
        [(text_with_trailing_pii,), ("a@b.c +999  500 1234",), (None,)], "note string"
    )
    assert collect_sorted_rows(privacy.scan_pii(notes_df, ["note"])) == [
        ("note", 2, 1, 1)
    ]
