"""Jobs that analyse churn rates, churn reasons and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import churn, cohorts, precursors, reasons
from subtide.plans import REPORTING_DATE
from subtide.sources.parquet import read_tables


def logo_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of all accounts that have churned."""
    return churn.logo_churn(read_tables(spark, data_dir))


def churn_by_plan_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank plan tiers by account churn rate."""
    return churn.churn_by_plan_ranked(read_tables(spark, data_dir))


def churn_by_industry_referral(
    spark: SparkSession, data_dir: str, min_accounts: int = 10, k: int = 20
) -> DataFrame:
    """Return the ``k`` highest-churn industry and referral pairs that meet ``min_accounts``."""
    return churn.churn_by_industry_referral(
        read_tables(spark, data_dir), min_accounts, k
    )


def churn_by_plan_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription churn rate and mean MRR after upgrades and downgrades."""
    return churn.churn_by_plan_change(read_tables(spark, data_dir))


def churn_by_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription churn rate by billing frequency and auto-renewal status."""
    return churn.churn_by_billing(read_tables(spark, data_dir))


def churn_by_feature_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account churn rate by number of features used."""
    return churn.churn_by_feature_breadth(read_tables(spark, data_dir))


def churn_by_error_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account churn rate by error quartile."""
    return churn.churn_by_error_quartile(read_tables(spark, data_dir))


def churn_by_csat_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account churn rate by support satisfaction (CSAT) band."""
    return churn.churn_by_csat_band(read_tables(spark, data_dir))


def at_risk_accounts(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Return the ``k`` active, paying accounts with the most usage and support risk signals."""
    return churn.at_risk_accounts(read_tables(spark, data_dir), k)


def churn_signal_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure disagreement between the four churn signals by account count and MRR."""
    return churn.churn_signal_agreement(read_tables(spark, data_dir))


def top_churn_reasons(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent churn reasons, with their shares and refunds."""
    return reasons.top_churn_reasons(read_tables(spark, data_dir), k)


def churn_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export report of all recorded churn reasons."""
    return reasons.churn_reason_report(read_tables(spark, data_dir))


def churn_reasons_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn events and refunds by reason, plan and industry."""
    return reasons.churn_reasons_by_segment(read_tables(spark, data_dir))


def churn_reason_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down churn reasons by plan, industry, referral source and latest billing frequency."""
    return reasons.churn_reason_drilldown(read_tables(spark, data_dir))


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return retention by monthly signup cohort, counting only accounts old enough for each age."""
    return cohorts.cohort_retention(read_tables(spark, data_dir), as_of)


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention export, with fixed cohort sizes, up to the latest date in the data."""
    return cohorts.cohort_report(read_tables(spark, data_dir))


def lifetime_by_plan(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return mean customer lifetime in months per plan tier."""
    return cohorts.lifetime_by_plan(read_tables(spark, data_dir), as_of)


def survival_by_plan(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the monthly account survival curve per plan, accounting for right-censoring."""
    return cohorts.survival_by_plan(read_tables(spark, data_dir), as_of)


def signals_before_churn(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare usage, errors and support over the prior three months by churn outcome."""
    return precursors.signals_before_churn(read_tables(spark, data_dir), as_of)


def cancellation_peak_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's peak-month cancellations with those its size and history predict."""
    return precursors.cancellation_peak_drivers(read_tables(spark, data_dir))
