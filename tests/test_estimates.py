"""Tests that approximate aggregates stay within their documented error bounds."""

import bisect

import pytest
from subtide.operators import estimates
from subtide.plans import product, product_sql
from tests.helpers import run_sql, collect_tuples

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def index_by_key(rows: list[tuple]) -> dict[tuple, tuple]:
    return {row[:2]: row[2:] for row in rows}


@parametrize_data_dirs
def test_feature_reach(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = index_by_key(run_sql(data_dir, product_sql.EXACT_FEATURE_REACH)[1])
    estimated = index_by_key(
        collect_tuples(product.approx_feature_reach(spark, data_dir))
    )
    assert estimated.keys() == exact.keys()
    for key, (usage_rows, accounts) in estimated.items():
        assert usage_rows == exact[key][0] and is_close(accounts, exact[key][1])


@parametrize_data_dirs
def test_monthly_funnel(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = index_by_key(run_sql(data_dir, product_sql.EXACT_MONTHLY_FUNNEL)[1])
    estimated = index_by_key(
        collect_tuples(product.approx_monthly_funnel(spark, data_dir))
    )
    assert estimated.keys() == exact.keys()
    for key, (events, accounts, month_accounts, share) in estimated.items():
        assert events == exact[key][0]
        assert is_close(accounts, exact[key][1]) and is_close(
            month_accounts, exact[key][2]
        )
        assert share == pytest.approx(min(100, 100 * accounts / month_accounts))


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    events = spark.range(900_000).selectExpr(
        "concat('A-', id div 3) AS account_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS event_ts",
        "concat('type ', id div 3 % 10) AS event_type",
    )
    funnel = estimates.approx_monthly_funnel({"product_events": events}).collect()
    assert len(funnel) == 10
    for row in funnel:
        assert is_close(row.approx_accounts, 30_000)
        assert is_close(row.approx_month_accounts, 300_000)
