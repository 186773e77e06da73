"""Recurring revenue jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import expansion, revenue
from subtide.plans import REPORTING_DATE
from subtide.sources.parquet import read_tables


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current MRR, ARR, account count and MRR per account for open subscriptions."""
    return revenue.headline_kpis(read_tables(spark, data_dir))


def top_accounts_by_mrr(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` accounts by current MRR."""
    return revenue.top_accounts_by_mrr(read_tables(spark, data_dir), k)


def monthly_mrr(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Return monthly active, new and churned MRR up to ``through`` or the latest start date."""
    return revenue.monthly_mrr(read_tables(spark, data_dir), through)


def mrr_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly MRR with net new MRR and month-over-month growth."""
    return revenue.mrr_waterfall(read_tables(spark, data_dir))


def mrr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exported monthly MRR report, with unrounded growth."""
    return revenue.mrr_report(read_tables(spark, data_dir))


def monthly_mrr_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly MRR and active account counts by plan and industry."""
    return revenue.monthly_mrr_by_segment(read_tables(spark, data_dir))


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly MRR changes into new, reactivation, expansion, contraction and lost MRR."""
    return expansion.mrr_movements(read_tables(spark, data_dir))


def revenue_retention(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return net and gross revenue retention, with cohorts defined by first paid month."""
    return expansion.revenue_retention(read_tables(spark, data_dir), as_of)
