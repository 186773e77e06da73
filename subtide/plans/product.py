"""Product usage jobs: feature adoption, event funnels and early activation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import adoption, engagement, estimates, features
from subtide.sources.parquet import read_tables


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct accounts, total usage and error rate by feature and beta status."""
    return features.feature_adoption(read_tables(spark, data_dir))


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the number of accounts that use them."""
    return features.feature_ranking(read_tables(spark, data_dir))


def feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exported report of distinct accounts, total usage and error rate per feature."""
    return features.feature_report(read_tables(spark, data_dir))


def approx_feature_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per feature by month, by year and overall."""
    return estimates.approx_feature_reach(read_tables(spark, data_dir))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accounts per event type."""
    return engagement.event_funnel(read_tables(spark, data_dir))


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exported report of distinct accounts per non-null event type."""
    return engagement.funnel_report(read_tables(spark, data_dir))


def approx_monthly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each month's active accounts performed each event type."""
    return estimates.approx_monthly_funnel(read_tables(spark, data_dir))


def early_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn rates for accounts with and without activity in their first 14 days."""
    return engagement.early_activation(read_tables(spark, data_dir))


def activation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exported report of churn by early activation."""
    return engagement.activation_report(read_tables(spark, data_dir))


def activation_path(
    spark: SparkSession, data_dir: str, path: Sequence[str] = adoption.ONBOARDING
) -> DataFrame:
    """Return the conversion rate, median duration and churn rate for each onboarding step."""
    return adoption.activation_path(read_tables(spark, data_dir), path)


def feature_co_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared account count, lift and churn rate for each feature pair."""
    return adoption.feature_co_adoption(read_tables(spark, data_dir))
