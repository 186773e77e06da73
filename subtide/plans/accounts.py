"""Jobs that build account-level tables and customer segment aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import accounts, segments
from subtide.plans import REPORTING_DATE
from subtide.sources.parquet import read_tables


def account_360(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each account's profile with its revenue, usage, support and churn metrics."""
    return accounts.account_360(read_tables(spark, data_dir), as_of)


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account features for the exports and the churn model, with 0 for no activity."""
    return accounts.account_features(read_tables(spark, data_dir))


def activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's expected activity window, from signup to first churn."""
    return accounts.activity_windows(read_tables(spark, data_dir))


def plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account count, churn rate and current MRR per plan tier."""
    return segments.plan_summary(read_tables(spark, data_dir))


def industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account count, churn rate and current MRR per industry."""
    return segments.industry_summary(read_tables(spark, data_dir))


def referral_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account count and churn rate per referral source."""
    return segments.referral_summary(read_tables(spark, data_dir))


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics for every combination of plan, industry and referral filters."""
    return segments.segment_scorecard(read_tables(spark, data_dir))
