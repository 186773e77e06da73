"""Tests for edge cases in the metric definitions, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from subtide.operators import (
    accounts,
    churn,
    engagement,
    expansion,
    revenue,
)
from subtide.sources.parquet import read_tables
from tests.helpers import make_tables, collect_tuples

TODAY = date(2026, 1, 15)

SUBSCRIPTIONS = [
    {"account_id": "a", "start_date": "2024-01-10", "mrr_amount": 100},
    {
        "account_id": "a",
        "start_date": "2024-01-20",
        "end_date": "2024-01-31",
        "mrr_amount": 50,
    },
    {
        "account_id": "b",
        "start_date": "2024-01-25",
        "end_date": "2024-02-01",
        "mrr_amount": 30,
    },
    {
        "account_id": "a",
        "start_date": "2024-03-01",
        "end_date": "2024-05-01",
        "mrr_amount": 20,
    },
]


def test_subscription_is_active_only_if_it_runs_past_month_end(spark):
    assert collect_tuples(
        revenue.mrr_waterfall(make_tables(spark, subscriptions=SUBSCRIPTIONS))
    ) == [
        (date(2024, 1, 1), 130, 180, 50, 130, None),
        (date(2024, 2, 1), 100, 0, 30, -30, -23.08),
        (date(2024, 3, 1), 120, 20, 0, 20, 20.0),
    ]


def test_calendar_can_extend_past_latest_start_date(spark):
    series = revenue.monthly_mrr(
        make_tables(spark, subscriptions=SUBSCRIPTIONS), date(2024, 6, 9)
    )
    assert sorted(collect_tuples(series))[3:] == [
        (date(2024, 4, 1), 120, 0, 0),
        (date(2024, 5, 1), 100, 0, 20),
        (date(2024, 6, 1), 100, 0, 0),
    ]


def test_never_active_subscriptions_add_no_active_mrr_and_growth_from_zero_is_null(
    spark,
):
    rows = [
        {"start_date": "2024-01-20", "end_date": "2024-01-05", "mrr_amount": 7},
        {"end_date": "2024-02-10", "mrr_amount": 5},
        {"start_date": "2024-01-20", "end_date": "2023-06-01", "mrr_amount": 1},
        {"start_date": "2024-03-31", "mrr_amount": 9},
    ]
    assert collect_tuples(
        revenue.mrr_report(make_tables(spark, subscriptions=rows))
    ) == [
        (date(2024, 1, 1), 0, 8, 7, 1, None),
        (date(2024, 2, 1), 0, 0, 5, -5, None),
        (date(2024, 3, 1), 9, 9, 0, 9, None),
    ]


def test_monthly_mrr_is_empty_without_start_dates(spark):
    tables = make_tables(
        spark, subscriptions=[{"end_date": "2024-02-10", "mrr_amount": 5}]
    )
    assert revenue.monthly_mrr(tables).isEmpty()


def test_segments_share_calendar_and_count_distinct_accounts(spark):
    tables = make_tables(
        spark,
        accounts=[
            {"account_id": account_id, "plan_tier": account_id} for account_id in "abc"
        ],
        subscriptions=[*SUBSCRIPTIONS, {"account_id": "c"}],
    )
    series = revenue.monthly_mrr_by_segment(tables, ["plan_tier"])
    active_counts = collect_tuples(
        series.orderBy("plan_tier", "month_start"), "active_accounts"
    )
    assert [count for (count,) in active_counts] == [1, 1, 1, 1, 0, 0, 0, 0, 0]


SUBSCRIPTION_HISTORY = [
    {"account_id": "a", "start_date": start, "end_date": end, "mrr_amount": amount}
    for start, end, amount in [
        ("2024-01-05", "2024-02-05", 100),
        ("2024-02-05", "2024-03-05", 150),
        ("2024-03-05", "2024-04-05", 80),
        ("2024-05-05", None, 60),
    ]
]


def test_plan_change_is_neither_new_nor_churned_mrr(spark):
    movements = expansion.mrr_movements(
        make_tables(spark, subscriptions=SUBSCRIPTION_HISTORY)
    )
    assert collect_tuples(movements, "active_mrr", *expansion.MOVEMENTS) == [
        (100, 100, 0, 0, 0, 0),
        (150, 0, 0, 50, 0, 0),
        (80, 0, 0, 0, -70, 0),
        (0, 0, 0, 0, 0, -80),
        (60, 0, 60, 0, 0, 0),
    ]


def test_gross_retention_excludes_expansion_and_incomplete_months(spark):
    tables = make_tables(spark, subscriptions=SUBSCRIPTION_HISTORY)
    retention = expansion.revenue_retention(tables, date(2024, 7, 31))
    assert collect_tuples(
        retention, "months_since_start", "net_retention_pct", "gross_retention_pct"
    ) == [
        (0, 100, 100),
        (1, 150, 100),
        (2, 80, 80),
        (3, 0, 0),
    ]


def test_account_360_and_account_features_differ_in_defaults_and_churn_reason(spark):
    tables = make_tables(
        spark,
        accounts=[{"account_id": "a"}],
        churn_events=[
            {"account_id": "a", "churn_date": "2024-03-01"},
            {"account_id": "a", "reason_code": "support"},
            {"account_id": "a", "reason_code": "budget", "churn_date": "2024-05-01"},
        ],
    )
    columns = ("total_subs", "current_mrr", "tickets", "churn_date", "reason_code")
    first_churn = date(2024, 3, 1)
    assert collect_tuples(accounts.account_360(tables, TODAY), *columns) == [
        (None, None, 0, first_churn, "budget")
    ]
    assert collect_tuples(accounts.account_features(tables), *columns) == [
        (0, 0, 0, first_churn, "support")
    ]


def test_activity_windows_always_end_after_signup(spark):
    tables = make_tables(
        spark,
        accounts=[
            {"account_id": account_id, "signup_date": "2024-01-01"}
            for account_id in "abc"
        ]
        + [{}],
        churn_events=[
            {"account_id": "a", "churn_date": "2024-01-02"},
            {"account_id": "b", "churn_date": "2024-01-01"},
        ],
    )
    assert dict(
        collect_tuples(accounts.activity_windows(tables), "account_id", "end_dt")
    ) == {
        "a": date(2024, 1, 2),
        "b": date(2024, 1, 31),
        "c": date(2024, 3, 31),
    }


def test_plans_are_ranked_by_unrounded_churn_rate(spark):
    counts_by_tier = {"a": (1, 3), "b": (333, 1000), "c": (2, 6)}
    rows = [
        {"plan_tier": tier, "churn_flag": int(i < churned)}
        for tier, (churned, total) in counts_by_tier.items()
        for i in range(total)
    ]
    ranked = churn.churn_by_plan_ranked(
        make_tables(spark, accounts=[*rows, {"plan_tier": "d"}])
    )
    assert sorted(collect_tuples(ranked, "plan_tier", "churn_pct", "churn_rank")) == [
        ("a", 33.3, 1),
        ("b", 33.3, 3),
        ("c", 33.3, 1),
        ("d", None, 4),
    ]


def test_mean_of_repeating_decimals_rounds_half_up(spark):
    hours_by_account = {"a": ["0.01", 0, 0], "b": ["0.01", 0, 0], "c": ["0.43", 0, 0]}
    tickets = [
        {"account_id": account_id, "resolution_time_hours": value}
        for account_id, values in hours_by_account.items()
        for value in values
    ]
    account_rows = [{"account_id": account_id} for account_id in hours_by_account]
    bands = churn.churn_by_csat_band(
        make_tables(spark, accounts=account_rows, support_tickets=tickets)
    )
    assert collect_tuples(bands) == [("no tickets", 3, None, 0.1)]


def test_risk_signal_thresholds_are_exclusive(spark):
    tables = make_tables(
        spark,
        accounts=[{"account_id": "a", "churn_flag": 0}, {"account_id": "b"}],
        subscriptions=[
            {"account_id": account_id, "mrr_amount": 1} for account_id in "ab"
        ],
        feature_usage=[{"subscription_id": 1, "usage_count": 500}],
        support_tickets=[{"account_id": "a", "satisfaction_score": 3}] * 5,
    )
    assert collect_tuples(
        churn.at_risk_accounts(tables), "account_id", "risk_score"
    ) == [("a", 1)]


def test_activation_window_ends_at_midnight(spark):
    tables = make_tables(
        spark,
        accounts=[
            {"account_id": account_id, "signup_date": "2024-01-01", "churn_flag": flag}
            for account_id, flag in (("a", 0), ("b", 1))
        ],
        product_events=[
            {"account_id": "a", "event_ts": "2024-01-15 00:00:00"},
            {"account_id": "b", "event_ts": "2024-01-15 00:00:01"},
            {
                "account_id": "b",
                "event_ts": "2024-01-01 00:00:00",
                "event_type": "signup",
            },
        ],
    )
    assert collect_tuples(engagement.early_activation(tables)) == [(1, 2, 50.0)]
    excluding_signups = engagement.early_activation(tables, exclude_types=["signup"])
    assert sorted(collect_tuples(excluding_signups)) == [(0, 1, 100.0), (1, 1, 0.0)]


def test_engagement_ignores_signups_and_null_event_types(spark):
    events = [
        {
            "account_id": "a",
            "event_ts": f"2024-{month}-01 00:00:00",
            "event_type": event_type,
        }
        for month, event_type in (
            ("01", "signup"),
            ("01", None),
            ("02", "login"),
            ("03", "login"),
        )
    ]
    account_rows = [
        {"account_id": account_id, "signup_date": "2024-01-01"} for account_id in "ab"
    ]
    tables = make_tables(spark, accounts=account_rows, product_events=events)
    account_engagement = engagement.with_engagement(
        tables["accounts"], tables["product_events"]
    )
    assert sorted(
        collect_tuples(
            account_engagement,
            "account_id",
            "events",
            "event_types",
            "active_first_14d",
        )
    ) == [
        ("a", 2, 1, 0),
        ("b", 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("analysis", "column", "descending"),
    [
        (revenue.mrr_waterfall, "month_start", False),
        (revenue.top_accounts_by_mrr, "current_mrr", True),
        (churn.churn_by_billing, "churn_pct", True),
        (churn.churn_by_feature_breadth, "feature_breadth", False),
        (engagement.event_funnel, "accounts", True),
        (engagement.funnel_report, "accounts", True),
    ],
)
def test_results_are_sorted(spark, sample_dir, analysis, column, descending):
    values = [row[column] for row in analysis(read_tables(spark, sample_dir)).collect()]
    assert len(values) > 1 and values == sorted(values, reverse=descending)
