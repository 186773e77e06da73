"""Data quality checks on the typed tables, run as a suite or individually."""

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import quality
from subtide.sources.parquet import read_tables


def warehouse_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count for each table and the failure count for each check."""
    return quality.quality_checks(read_tables(spark, data_dir))


def quality_check_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail each check so they can be corrected."""
    return quality.quality_check_offenders(read_tables(spark, data_dir))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records with different IDs, which are overcounted in every report."""
    return quality.repeated_records(read_tables(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table."""
    return quality.row_counts(read_tables(spark, data_dir))


def flagged_churn_no_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts that are flagged as churned but have no churn event."""
    return quality.count_failures(
        read_tables(spark, data_dir), quality.FLAGGED_CHURN_NO_EVENT
    )


def event_but_flag_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts that are flagged as active but have a churn event."""
    return quality.count_failures(
        read_tables(spark, data_dir), quality.EVENT_BUT_FLAG_ZERO
    )


def bad_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions that end before they start."""
    return quality.count_failures(read_tables(spark, data_dir), quality.BAD_DATE_RANGE)


def bad_ticket_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets that were closed before they were submitted."""
    return quality.count_failures(
        read_tables(spark, data_dir), quality.BAD_TICKET_DATES
    )


def paying_but_zero_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-trial subscriptions without positive MRR."""
    return quality.count_failures(
        read_tables(spark, data_dir), quality.PAYING_BUT_ZERO_MRR
    )
