"""Tests for the full pipeline's optimizations on its two largest tables."""

from subtide.operators import accounts, quality
from subtide.schemas import ACCOUNTS, PRODUCT_EVENTS
from tests.helpers import make_tables, collect_tuples


def test_duplicate_ids_are_counted_exactly(spark):
    ids = [0, 1, 63, 63, 63, 64, -1, -64, -65, -65, 2**63 - 1, -(2**63), None, None]
    tables = make_tables(
        spark,
        accounts=[{"account_id": n} for n in ids],
        product_events=[{"event_id": n, "account_id": "a"} for n in ids],
    )
    violations_df = quality.key_violations(tables, [ACCOUNTS, PRODUCT_EVENTS])
    assert sorted(collect_tuples(violations_df)) == [
        ("accounts", 2, 3),
        ("product_events", 2, 3),
    ]
