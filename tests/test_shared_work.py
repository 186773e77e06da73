"""Tests that reports in a job reuse expensive computations without changing their results."""

import pytest

from subtide.operators import accounts, engagement
from subtide.plans import reports
from subtide.session import HASH_JOIN_SETTING, hash_joins
from subtide.sources.parquet import read_tables
from tests.helpers import LARGE_DATA_SETTINGS, make_tables, settings, collect_tuples


def reads_table(df, table_name: str) -> bool:
    return any(f"/{table_name}.parquet" in path for path in df.inputFiles())


def test_reports_reuse_account_revenue_aggregate(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir)
    shared_tables = accounts.with_shared_aggregates(tables)
    for name in ("kpis", "churn_by_plan", "churn_by_industry"):
        report = reports.BUSINESS_REPORTS[name]
        assert reads_table(report(tables), "subscriptions") and not reads_table(
            report(shared_tables), "subscriptions"
        )
        assert collect_tuples(report(shared_tables)) == collect_tuples(report(tables))


@pytest.mark.parametrize("size", [0, 600])
def test_reports_from_event_aggregates_match_raw_events(spark, size):
    events = [
        {
            "account_id": n % 7,
            "event_type": n % 150,
            "event_ts": f"2024-01-{n % 21 + 10} 09:00:00",
        }
        for n in range(size)
    ]
    incomplete_events = [
        {"account_id": "untyped"},
        {"event_type": "anonymous"},
        {"event_type": 3},
    ]
    signups = [{"signup_date": "2024-01-01", "churn_flag": n % 2} for n in range(9)]
    tables = make_tables(
        spark, accounts=signups, product_events=events + incomplete_events[:size]
    )
    tables_without_events = dict(engagement.with_event_aggregates(tables))
    del tables_without_events["product_events"]
    for report in (*reports.EVENT_REPORTS.values(), engagement.event_funnel):
        assert collect_tuples(report(tables_without_events)) == collect_tuples(
            report(tables)
        )


def test_hash_joins_apply_only_within_context_and_size_threshold(spark):
    def uses_shuffled_hash_join() -> bool:
        joined_df = spark.range(900).selectExpr("id + 1 AS id").join(small_df, "id")
        assert len(joined_df.collect()) == 50
        return (
            "ShuffledHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        )

    small_df = spark.range(50).selectExpr("id + 2 AS id")
    with settings(
        spark,
        {
            **LARGE_DATA_SETTINGS,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        },
    ):
        with hash_joins(spark):
            assert uses_shuffled_hash_join()
        assert not uses_shuffled_hash_join()
        with settings(spark, {HASH_JOIN_SETTING: "0"}), hash_joins(spark):
            assert not uses_shuffled_hash_join()
