"""Tests for the cleaning rules and the data quality log. The corrupted records are synthetic."""

from datetime import date
from decimal import Decimal
from subtide.operators.cleaning import clean_table
from subtide.plans import cleaning, cleaning_sql
from subtide.schemas import (
    ACCOUNTS,
    EXPORT_TABLES,
    FEATURE_USAGE,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
)
from subtide.sources.parquet import read_raw_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    csv_records,
    make_export,
    run_sql,
    collect_tuples,
)


def test_orphan_removal_runs_after_deduplication_and_cascades_to_usage(spark):
    raw = make_export(
        spark,
        accounts=[{"account_id": "a"}],
        subscriptions=[
            {"subscription_id": "lost", "account_id": "unknown"},
            {"subscription_id": "lost", "account_id": "a"},
            {"subscription_id": "kept", "account_id": "a"},
        ],
        feature_usage=[
            {"usage_id": key, "subscription_id": key} for key in ("lost", "kept")
        ],
    )
    assert collect_tuples(clean_table(raw, SUBSCRIPTIONS), "subscription_id") == [
        ("kept",)
    ]
    assert collect_tuples(clean_table(raw, FEATURE_USAGE), "usage_id") == [("kept",)]


def test_only_invalid_values_are_set_to_null(spark):
    def make_subscription(subscription_id: str, end_date: str, amount: str) -> dict:
        dates = {"start_date": "2024-03-02 12:00:00", "end_date": end_date}
        amounts = {"mrr_amount": amount, "arr_amount": amount}
        return {
            "subscription_id": subscription_id,
            "account_id": "a",
            **dates,
            **amounts,
        }

    timestamps = {"submitted_at": "2024-03-02 00:00:01", "closed_at": "2024-03-02"}
    raw = make_export(
        spark,
        accounts=[{"account_id": "a"}],
        subscriptions=[
            make_subscription("1", "2024-03-01", "-1"),
            make_subscription("2", "2024-03-02", "0"),
        ],
        support_tickets=[
            {
                "ticket_id": 1,
                "account_id": "a",
                "resolution_time_hours": -2,
                **timestamps,
            }
        ],
    )
    subscriptions = clean_table(raw, SUBSCRIPTIONS).orderBy("subscription_id")
    assert collect_tuples(subscriptions, "end_date", "mrr_amount", "arr_amount") == [
        (None, None, Decimal(-1)),
        (date(2024, 3, 2), Decimal(0), Decimal(0)),
    ]
    tickets = clean_table(raw, SUPPORT_TICKETS)
    assert collect_tuples(tickets, "closed_at", "resolution_time_hours") == [
        (None, Decimal(-2))
    ]


def test_aligns_columns_to_schema_by_name(spark):
    columns = ["line_no", "COUNTRY", " Account Id ", "country", "notes"]
    raw = {
        "accounts": spark.createDataFrame([(1, "NA", "a", "US", "call back")], columns)
    }
    accounts = clean_table(raw, ACCOUNTS)
    assert dict(accounts.dtypes) == ACCOUNTS.columns
    assert collect_tuples(accounts, "country", "industry", "seats") == [
        ("NA", "Unknown", None)
    ]


def test_cleaning_is_idempotent(spark, awkward_dir):
    raw = read_raw_tables(spark, awkward_dir)
    cleaned_once = clean_table(raw, SUBSCRIPTIONS)
    string_casts = (
        f"CAST({name} AS STRING) AS {name}" for name in SUBSCRIPTIONS.columns
    )
    exported = cleaned_once.selectExpr(
        "xxhash64(subscription_id) AS line_no", *string_casts
    ).repartition(5)
    cleaned_twice = clean_table({**raw, "subscriptions": exported}, SUBSCRIPTIONS)
    assert_same_rows(collect_tuples(cleaned_twice), collect_tuples(cleaned_once))


def test_second_export_overwrites_tables_and_quality_log(
    spark, sample_dir, awkward_dir, tmp_path
):
    cleaning.clean_export(spark, sample_dir, str(tmp_path))
    cleaning.clean_export(spark, awkward_dir, str(tmp_path))
    for spec in EXPORT_TABLES:
        written = spark.read.parquet(f"{tmp_path}/{spec.name}")
        assert dict(written.dtypes) == spec.columns
        assert_matches_sql(written, awkward_dir, cleaning_sql.CLEAN_TABLES[spec.name])
    header, entries = csv_records(f"{tmp_path}/data_quality_log")
    assert header == ["table", "issue", "count"]
    log_rows = [(table, issue, int(count)) for table, issue, count in entries]
    assert_same_rows(log_rows, run_sql(awkward_dir, cleaning_sql.DATA_QUALITY_LOG)[1])


def test_empty_quality_log_includes_header(spark, empty_dir, tmp_path):
    cleaning.data_quality_log(spark, empty_dir, str(tmp_path))
    log_path = f"{tmp_path}/data_quality_log"
    assert csv_records(log_path) == (["table", "issue", "count"], [])
