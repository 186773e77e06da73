"""Tests against a small business dataset with hand-calculated expected results."""

from datetime import date
from decimal import Decimal as Money

import pytest

from subtide.__main__ import find_jobs
from subtide.operators.churn import churn_by_industry_referral
from subtide.plans.cleaning import unreadable_value_counts
from tests.helpers import assert_same_rows, make_tables, collect_tuples, write_tables


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


SOURCE_TABLES = {
    "accounts": table(
        "account_id plan_tier industry referral_source signup_date churn_flag",
        ("a", "Pro", "Retail", "Ads", "2024-01-31", 1),
        ("b", "Pro", "Retail", "Ads", "2025-01-01", 0),
        ("c", "Pro", None, "Unknown", "2025-03-16", 1),
        ("d", "Basic", "Retail", None, "2025-03-15", None),
        ("e", None, None, "ads", None, None),
    ),
    "subscriptions": table(
        "account_id start_date end_date mrr_amount is_trial upgrade_flag downgrade_flag churn_flag",
        ("a", "2025-01-31", "2025-03-01", 100, 0, 1, 0, 1),
        ("b", "2025-01-01", None, 51, 0, 1, 0, 0),
        ("b", "2025-03-10", "2024-03-05", 20, 1, 0, 0, None),
        ("d", None, None, -5, 0, 0, 0, None),
        ("nobody", "2025-03-31", None, 7, None, None, 1, 1),
    ),
    "support_tickets": table(
        "account_id submitted_at closed_at satisfaction_score",
        ("a", "2025-01-02 10:00:00", "2025-01-02 09:59:59", 2.9),
        ("a", "2025-01-02 10:00:00", "2025-01-02 10:00:00", 3),
        *[("b", None, None, 4.9)] * 2,
        ("b", None, None, 7),
        ("b", None, None, None),
    ),
    "churn_events": table(
        "account_id churn_date reason_code refund_amount_usd is_reactivation",
        ("a", "2025-03-01", "price", 10, 0),
        ("a", "2024-04-30", "price", 2.5, 1),
        ("b", None, None, None, None),
        ("nobody", "2025-01-01", "price", 30, 1),
    ),
    "product_events": table(
        "account_id event_ts",
        ("a", "2024-02-14 00:00:00"),
        ("b", "2024-12-31 08:00:00"),
        ("d", "2025-03-29 00:00:01"),
    ),
}

# Lifetimes in whole months: a = 2 (31 January to 30 April), b = 12, c = 9, d = 10.
EXPECTED_RESULTS = {
    "logo_churn": [(66.67,)],
    "churn_by_plan_change": [
        (1, 0, 2, 50.0, 76),
        (0, 0, 2, None, 8),
        (None, 1, 1, 100.0, 7),
    ],
    "churn_signal_agreement": [
        (1, True, True, True, 1, Money(0)),
        (0, True, False, False, 1, Money(51)),
        (1, False, False, False, 1, Money(0)),
        (None, False, False, False, 2, Money(-5)),
    ],
    "churn_reasons_by_segment": [
        ("price", "Pro", "Retail", 2, Money("12.5")),
        (None, "Pro", "Retail", 1, None),
    ],
    "lifetime_by_plan": [("Pro", 7.7, 3), ("Basic", 10.0, 1), (None, None, 1)],
    "activation_report": [(1, 2, 50.0), (0, 0, None)],
    "csat_distribution": dict(
        Poor=1, Average=1, Good=2, Excellent=1, Unscored=1
    ).items(),
    "customer_kpis": [(5, 3, 1, 2, 200 / 3, 8.25)],
    "revenue_kpis": [(*map(Money, (53, 636, 178, 120, 58)), 53.0)],
    "churn_kpis": [(200 / 3, 2, Money(120), 4, Money("42.5"), 2)],
    "subscription_status": [("open", 3), ("ended", 2)],
    "customer_growth": [
        *(("month", *row) for row in [("2024-01", 1), ("2025-01", 1), ("2025-03", 2)]),
        *(("month_of_year", *row) for row in [("01", 2), ("03", 2)]),
    ],
    "cancellation_trend": [
        ("month", "2024-03", 1),
        ("month", "2025-03", 1),
        ("month_of_year", "03", 2),
    ],
    "current_mrr_by_month": [
        *(
            ("month", period, Money(mrr))
            for period, mrr in [("2024-01", 0), ("2025-01", 51), ("2025-03", -5)]
        ),
        *(
            ("month_of_year", period, Money(mrr))
            for period, mrr in [("01", 51), ("03", -5)]
        ),
    ],
    "mrr_trend": [
        (grain, year_prefix + month, Money(active_mrr))
        for grain, year_prefix in [("month", "2025-"), ("month_of_year", "")]
        for month, active_mrr in [("01", 151), ("02", 151), ("03", 58)]
    ],
    "plan_summary": [("Pro", 3, 200 / 3, Money(51)), ("Basic", 1, None, Money(-5))],
    "referral_summary": [("Ads", 2, 50.0), ("Unknown", 1, 100.0), ("ads", 1, None)],
    "quality_check_offenders": [
        ("flagged_churn_no_event", "c", "c"),
        ("event_but_flag_zero", "b", "b"),
        ("bad_date_range", "3", "b"),
        ("bad_ticket_dates", "1", "a"),
        ("paying_but_zero_mrr", "4", "d"),
    ],
    "repeated_records": [("support_tickets", "3", 2)],
    # Only account a has a valid cancellation. Its subscription and b's were at risk in two prior months.
    "cancellation_peak_drivers": [
        (dimension, segment, date(2025, 3, 1), 2, 1, Money(100), 0.0)
        for dimension, segment in [
            ("plan_tier", "Pro"),
            ("industry", "Retail"),
            ("referral_source", "Ads"),
            ("billing_frequency", None),
        ]
    ],
}


@pytest.fixture(scope="module")
def business_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("business"), **SOURCE_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_expected_result(spark, business_dir, name):
    assert_same_rows(
        collect_tuples(find_jobs()[name](spark, business_dir)), EXPECTED_RESULTS[name]
    )


def test_segments_require_ten_accounts_and_rank_by_rounded_churn_rate(spark):
    churn_flags = {
        "too small": [1] * 9,
        "just enough": [1] + [None] * 9,
        "b: 33.33": [1] * 4 + [0] * 8,
        "a: 33.26": [1] * 143 + [0] * 287,
        None: [1] * 4 + [0] * 8,
        "unknown": [None] * 10,
    }
    accounts = [
        {"industry": industry, "churn_flag": flag}
        for industry in churn_flags
        for flag in churn_flags[industry]
    ]
    ranking_df = churn_by_industry_referral(make_tables(spark, accounts=accounts))
    assert collect_tuples(ranking_df, "industry", "churn_pct") == [
        ("just enough", 100.0),
        (None, 33.3),
        ("a: 33.26", 33.3),
        ("b: 33.33", 33.3),
        ("unknown", None),
    ]


def test_counts_blank_readable_and_unreadable_values(spark, tmp_path):
    seats = [
        None,
        " ",
        "nan",
        " 5.0 ",
        "-3",
        "1e2",
        "+7",
        "NA",
        "1,250",
        "12d",
        "inf",
        "3e9",
    ]
    data_dir = write_tables(
        tmp_path, raw_accounts=[{"seats": value} for value in seats]
    )
    counts = collect_tuples(unreadable_value_counts(spark, data_dir))
    assert len(counts) == 30
    assert {("accounts", "seats", 3, 4, 5), ("accounts", "is_trial", 12, 0, 0)} <= set(
        counts
    )
