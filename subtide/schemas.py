"""Schemas, primary keys and foreign keys for the six tables of a subscription business."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# DataFrames keyed by table name. Functions look up only the tables they need.
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and parent relationship.

    The first column is the primary key. A child table includes its parent's primary key as a
    foreign key with the same name.
    """

    name: str
    columns: Mapping[str, str]
    parent: TableSpec | None = None
    file_keyword: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def id_columns(self) -> list[str]:
        """The primary key, followed by the foreign key if the table has a parent."""
        return [self.key, self.parent.key] if self.parent else [self.key]

    @property
    def flags(self) -> list[str]:
        """Flag columns, encoded as 1 (true), 0 (false) or null (unknown)."""
        return [
            name
            for name in self.columns
            if name.startswith("is_") or name.endswith("_flag")
        ]

    @property
    def numbers(self) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if dtype.startswith(("int", "bigint", "decimal")) and name not in self.flags
        }

    @property
    def times(self) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if dtype in ("date", "timestamp_ntz")
        }

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def raw(self) -> TableSpec:
        """The raw export schema: the source line number, then every column as a string."""
        string_columns = dict.fromkeys(self.columns, "string")
        return TableSpec(f"raw_{self.name}", {"line_no": "bigint", **string_columns})


ACCOUNTS = TableSpec(
    "accounts",
    {
        "account_id": "string",
        "account_name": "string",
        "industry": "string",
        "country": "string",
        "signup_date": "date",
        "referral_source": "string",
        "plan_tier": "string",
        "seats": "int",
        "is_trial": "int",
        "churn_flag": "int",
    },
    file_keyword="account",
)

SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    {
        "subscription_id": "string",
        "account_id": "string",
        "start_date": "date",
        "end_date": "date",
        "plan_tier": "string",
        "seats": "int",
        "mrr_amount": "decimal(12,2)",
        "arr_amount": "decimal(12,2)",
        "is_trial": "int",
        "upgrade_flag": "int",
        "downgrade_flag": "int",
        "churn_flag": "int",
        "billing_frequency": "string",
        "auto_renew_flag": "int",
    },
    parent=ACCOUNTS,
    file_keyword="subscription",
)

FEATURE_USAGE = TableSpec(
    "feature_usage",
    {
        "usage_id": "string",
        "subscription_id": "string",
        "usage_date": "date",
        "feature_name": "string",
        "usage_count": "int",
        "usage_duration_secs": "int",
        "error_count": "int",
        "is_beta_feature": "int",
    },
    parent=SUBSCRIPTIONS,
    file_keyword="feature",
)

SUPPORT_TICKETS = TableSpec(
    "support_tickets",
    {
        "ticket_id": "string",
        "account_id": "string",
        "submitted_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "resolution_time_hours": "decimal(10,2)",
        "priority": "string",
        "first_response_time_minutes": "decimal(10,2)",
        "satisfaction_score": "decimal(3,1)",
        "escalation_flag": "int",
    },
    parent=ACCOUNTS,
    file_keyword="ticket",
)

CHURN_EVENTS = TableSpec(
    "churn_events",
    {
        "churn_event_id": "string",
        "account_id": "string",
        "churn_date": "date",
        "reason_code": "string",
        "refund_amount_usd": "decimal(12,2)",
        "preceding_upgrade_flag": "int",
        "preceding_downgrade_flag": "int",
        "is_reactivation": "int",
        "feedback_text": "string",
    },
    parent=ACCOUNTS,
    file_keyword="churn",
)

PRODUCT_EVENTS = TableSpec(
    "product_events",
    {
        "event_id": "bigint",
        "account_id": "string",
        "event_ts": "timestamp_ntz",
        "event_type": "string",
    },
    parent=ACCOUNTS,
)

# Parent tables precede child tables. The event log is optional and is never part of an export.
EXPORT_TABLES = (ACCOUNTS, SUBSCRIPTIONS, FEATURE_USAGE, SUPPORT_TICKETS, CHURN_EVENTS)
ALL_TABLES = (*EXPORT_TABLES, PRODUCT_EVENTS)


def get_table_specs(tables: Tables) -> list[TableSpec]:
    """Return the specs for the given tables in dependency order, parents first."""
    return [spec for spec in ALL_TABLES if spec.name in tables]
