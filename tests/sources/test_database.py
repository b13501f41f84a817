"""Database tests that use an in-memory database embedded in the Spark process; no server is started."""

from datetime import date
from decimal import Decimal

import pytest
from martspark.sources.database import Database
from tests.helpers import collect_sorted_rows

RECORDS = [
    (None, None, None, None),
    (-(2**63), "", date(1999, 12, 31), Decimal("-0.01")),
    (0, " ž 😀 " * 10_000, date(2026, 3, 8), Decimal("99999999.99")),
    (0, "same id", None, None),
    (2**63 - 1, "last", None, None),
]


@pytest.fixture
def lines(frame):
    return frame(RECORDS, "id bigint, text string, day date, amount decimal(10,2)")


@pytest.fixture
def database(spark):
    return Database.of_session(spark)


@pytest.mark.parametrize("cuts", [None, [], [0], [5, 0, 0, -7]])
def test_partitioned_read_returns_each_row_exactly_once(spark, database, lines, cuts):
    database.replace_table("lines", lines)
    assert (
        collect_sorted_rows(database.read_table(spark, "lines", "id", cuts)) == RECORDS
    )


def inject_duplicate_writes(num_loads, monkeypatch):
    """Write duplicate rows in the first ``num_loads`` loads to simulate a task retried after its commit."""
    original_replace_table = Database.replace_table
    calls = []

    def replace_with_duplicates(self, table, df):
        calls.append(table)
        original_replace_table(
            self, table, df.union(df) if len(calls) <= num_loads else df
        )

    monkeypatch.setattr(Database, "replace_table", replace_with_duplicates)
