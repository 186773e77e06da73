"""Jobs that apply a single cleaning rule, to inspect its effect on a table in a new export.

Each job trims whitespace, applies its rule, and returns all remaining records with their
line_no. ``spec`` selects the table and defaults to subscriptions, to which every rule applies.
"""

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import cleaning
from subtide.schemas import SUBSCRIPTIONS, TableSpec
from subtide.sources.parquet import read_raw_tables


def normalize_nulls(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Trim whitespace and replace missing-value markers with nulls."""
    return cleaning.select_normalized_columns(
        read_raw_tables(spark, data_dir)[spec.name], spec.columns
    )


def drop_header_rows(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Drop repeated header rows."""
    return cleaning.drop_header_rows(normalize_nulls(spark, data_dir, spec), spec.key)


def drop_exact_duplicates(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Drop exact duplicates, keeping the first occurrence."""
    records = normalize_nulls(spark, data_dir, spec)
    return cleaning.drop_exact_duplicates(records).select(*records.columns)


def dedupe_by_key(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Deduplicate by primary key, keeping the first occurrence."""
    return cleaning.dedupe_by_key(normalize_nulls(spark, data_dir, spec), [spec.key])


def drop_missing_keys(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Drop records with a null primary key."""
    return cleaning.drop_missing_keys(normalize_nulls(spark, data_dir, spec), spec.key)


def coerce_flags(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Cast flag columns to their schema types."""
    return cleaning.coerce_flags(normalize_nulls(spark, data_dir, spec), spec.flags)


def coerce_numbers(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Cast numeric columns to their schema types."""
    return cleaning.coerce_numbers(normalize_nulls(spark, data_dir, spec), spec.numbers)


def coerce_dates(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Cast date and timestamp columns to their schema types."""
    return cleaning.coerce_dates(normalize_nulls(spark, data_dir, spec), spec.times)


def standardize_categories(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Standardize the values of categorical columns."""
    return cleaning.standardize_categories(normalize_nulls(spark, data_dir, spec))


def null_inverted_ranges(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Parse time columns, null any end that precedes its start, and flag it in was_inverted."""
    if spec.name not in cleaning.PERIODS:
        raise ValueError(
            f"Only {' and '.join(cleaning.PERIODS)} have a start and an end."
        )
    parsed_records = coerce_dates(spark, data_dir, spec)
    return cleaning.null_inverted_ranges(parsed_records, cleaning.PERIODS[spec.name])


def null_out_of_range(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Set out-of-range numbers to null and flag them in was_out_of_range."""
    if spec.name not in cleaning.BOUNDS:
        raise ValueError(
            f"Only {', '.join(cleaning.BOUNDS)} have a number with bounds."
        )
    records = normalize_nulls(spark, data_dir, spec)
    return cleaning.null_out_of_range(records, cleaning.BOUNDS[spec.name])


def drop_orphans(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUBSCRIPTIONS
) -> DataFrame:
    """Drop records whose foreign key has no match in the cleaned parent table."""
    records = normalize_nulls(spark, data_dir, spec)
    return cleaning.drop_orphans(
        records, read_raw_tables(spark, data_dir), spec
    ).select(*records.columns)
