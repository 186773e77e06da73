"""Support ticket jobs."""

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import support
from subtide.sources.parquet import read_tables


def ticket_priority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count, escalation rate, mean first response time and CSAT by priority."""
    return support.ticket_priority_mix(read_tables(spark, data_dir))


def support_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exported report of ticket metrics by priority."""
    return support.support_report(read_tables(spark, data_dir))


def csat_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per satisfaction band."""
    return support.csat_distribution(read_tables(spark, data_dir))
