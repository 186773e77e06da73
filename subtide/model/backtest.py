"""Backtest the churn model on point-in-time snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from subtide.concurrency import run_concurrently
from subtide.functions.columns import with_columns
from subtide.functions.dates import date_literal
from subtide.model.classifier import Boosting, score_examples, train_churn_model
from subtide.model.split import with_label
from subtide.operators.accounts import (
    account_activity,
    aggregate_churn_events,
    join_account_aggregates,
)
from subtide.operators.incremental import split_by_date
from subtide.schemas import Tables
from subtide.sources.scratch import materialize


def forecast(
    tables: Tables, cutoff: date, horizon_days: int, boosting: Boosting = Boosting()
) -> DataFrame | None:
    """Train on data before ``cutoff`` and return scored examples, or None if it has no churn.

    The 'train' split holds accounts as of one horizon before the cutoff, and 'test' holds accounts
    as of the cutoff. Each is labelled by whether it churned during the following horizon.
    """

    def build_examples(as_of_date: date, split: str) -> DataFrame:
        features = account_activity(
            snapshot_at_cutoff(tables, as_of_date, horizon_days)
        )
        return materialize(
            with_columns(with_label(features), split=f"'{split}'"), "examples"
        )

    train_df, test_df = run_concurrently(
        tables["accounts"].sparkSession,
        lambda: build_examples(cutoff - timedelta(days=horizon_days), "train"),
        lambda: build_examples(cutoff, "test"),
    )
    model = train_churn_model(train_df, boosting=boosting)
    return (
        None
        if model is None
        else score_examples(model, train_df.unionByName(test_df)).scored
    )


def snapshot_at_cutoff(tables: Tables, cutoff: date, horizon_days: int) -> Tables:
    """Return the tables as of just before ``cutoff``, with the label in the accounts' churn_flag.

    Only accounts that had signed up and not yet churned are included. The flag is set if the first
    churn event occurred within ``horizon_days``. Subscriptions that ended later are treated as
    open, and tickets closed later have null outcome columns. Account profiles have no history, so
    plan and seats keep their current values.
    """
    start = date_literal(cutoff)
    end = date_literal(cutoff + timedelta(days=horizon_days))
    history, _ = split_by_date(tables, cutoff)
    active_accounts = join_account_aggregates(
        tables["accounts"], aggregate_churn_events(tables)
    ).filter(f"signup_date < {start} AND (churn_date IS NULL OR churn_date >= {start})")
    labelled_accounts = with_columns(
        active_accounts, churn_flag=f"IF(churn_date < {end}, 1, 0)"
    )
    ticket_outcome_exprs = {
        name: f"IF(CAST(closed_at AS DATE) < {start}, {name}, NULL)"
        for name in ("resolution_time_hours", "satisfaction_score", "escalation_flag")
    }
    return {
        **history,
        "accounts": labelled_accounts.drop("churn_date"),
        "subscriptions": with_columns(
            history["subscriptions"], end_date=f"IF(end_date < {start}, end_date, NULL)"
        ),
        "support_tickets": with_columns(
            history["support_tickets"], **ticket_outcome_exprs
        ),
    }
