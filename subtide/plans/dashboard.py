"""Jobs that compute dashboard KPIs and trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import dashboard
from subtide.plans import REPORTING_DATE
from subtide.sources.parquet import read_tables

# Customers count as new from the start of the year before REPORTING_DATE.
NEW_CUSTOMER_CUTOFF = date(REPORTING_DATE.year - 1, 1, 1)


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine headline customer, revenue and support KPIs in their export format."""
    return dashboard.kpi_table(read_tables(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, open subscriptions, customers, churn rate and MRR per active customer."""
    return dashboard.executive_kpis(read_tables(spark, data_dir))


def customer_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    since: date | None = NEW_CUSTOMER_CUTOFF,
) -> DataFrame:
    """Return total, new, active and churned customer counts, churn rate and mean lifetime."""
    return dashboard.customer_kpis(read_tables(spark, data_dir), as_of, since)


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of usage records, active users, uses, features and errors, plus error rate."""
    return dashboard.product_kpis(read_tables(spark, data_dir))


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current revenue, all-time new, churned and net MRR, and MRR per active customer."""
    return dashboard.revenue_kpis(read_tables(spark, data_dir))


def churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn rate, churned customers and MRR, churn events, refunds and reactivations."""
    return dashboard.churn_kpis(read_tables(spark, data_dir))


def subscription_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and ended subscriptions."""
    return dashboard.subscription_status(read_tables(spark, data_dir))


def customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups by month and by month of year."""
    return dashboard.customer_growth(read_tables(spark, data_dir))


def cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscription cancellations by month and by month of year."""
    return dashboard.cancellation_trend(read_tables(spark, data_dir))


def current_mrr_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current MRR by customer signup month."""
    return dashboard.current_mrr_by_month(read_tables(spark, data_dir))


def mrr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end active MRR by month and by month of year."""
    return dashboard.mrr_trend(read_tables(spark, data_dir))
