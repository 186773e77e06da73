"""Tests for the churn model. Pipeline tests train a few trees; the quality test trains the full ensemble."""

import itertools
import random
from datetime import date

import pytest
from subtide.model.backtest import snapshot_at_cutoff
from subtide.operators.accounts import account_activity
from tests.helpers import make_tables, collect_tuples


def pairwise_auc(scores_and_labels: list[tuple[float, int]]) -> float:
    positive_scores = [score for score, label in scores_and_labels if label]
    negative_scores = [score for score, label in scores_and_labels if not label]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos, neg in itertools.product(positive_scores, negative_scores)
    )
    return concordant_pairs / (len(positive_scores) * len(negative_scores))


def test_backtest_does_not_leak_data_after_cutoff(spark):
    churn_dates = {"gone": "2024-05-31", "soon": "2024-06-01", "later": "2024-07-01"}
    tables = make_tables(
        spark,
        accounts=[
            *(
                {"account_id": account_id, "signup_date": "2024-01-01"}
                for account_id in [*churn_dates, "never"]
            ),
            {"account_id": "new", "signup_date": "2024-06-01"},
        ],
        churn_events=[
            {"account_id": account_id, "churn_date": day}
            for account_id, day in churn_dates.items()
        ],
        subscriptions=[
            {
                "account_id": "soon",
                "start_date": day,
                "end_date": "2024-06-02",
                "mrr_amount": 9,
            }
            for day in ("2024-01-01", "2024-06-01")
        ],
        feature_usage=[
            {"subscription_id": 1, "usage_date": day, "usage_count": 4}
            for day in ("2024-05-31", "2024-06-01", None)
        ],
        support_tickets=[
            {
                "account_id": "soon",
                "submitted_at": "2024-05-31 09:00:00",
                "closed_at": "2024-06-01 09:00:00",
                "satisfaction_score": 1,
            }
        ],
    )
    activity_df = account_activity(
        snapshot_at_cutoff(tables, date(2024, 6, 1), horizon_days=30)
    )
    columns = (
        "account_id",
        "churn_flag",
        "current_mrr",
        "total_usage",
        "tickets",
        "avg_csat",
    )
    assert sorted(collect_tuples(activity_df, *columns)) == [
        ("later", 0, 0, 0, 0, None),
        ("never", 0, 0, 0, 0, None),
        ("soon", 1, 9, 4, 1, None),
    ]
