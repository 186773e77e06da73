"""Jobs that clean the raw export and report on its data quality."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from subtide.concurrency import run_concurrently
from subtide.operators import cleaning_audit as audit
from subtide.operators.cleaning import clean_table
from subtide.operators.cleaning_audit import audit_export, kept_tables
from subtide.operators.quality import row_counts
from subtide.operators.reshape import union_all
from subtide.schemas import (
    ACCOUNTS,
    CHURN_EVENTS,
    EXPORT_TABLES,
    FEATURE_USAGE,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    Tables,
)
from subtide.sources.csv_export import read_csv_export
from subtide.sources.csv_reports import read_report, write_report
from subtide.sources.outputs import Output, AtomicUpdate
from subtide.sources.parquet import read_raw_tables
from subtide.sources.scratch import materialize, resolve_output_folder
from subtide.sources.warehouse import Warehouse

QUALITY_LOG = "data_quality_log"


def clean_accounts(
    spark: SparkSession,
    data_dir: str,
    csv: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return one typed row per account, with standardized category values."""
    return clean_table(read_export(spark, data_dir, csv), ACCOUNTS, date_formats)


def clean_subscriptions(
    spark: SparkSession,
    data_dir: str,
    csv: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return typed subscriptions of known accounts, nulling negative MRR and inverted end dates."""
    return clean_table(read_export(spark, data_dir, csv), SUBSCRIPTIONS, date_formats)


def clean_feature_usage(
    spark: SparkSession,
    data_dir: str,
    csv: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return typed usage records of valid subscriptions, nulling negative usage counts."""
    return clean_table(read_export(spark, data_dir, csv), FEATURE_USAGE, date_formats)


def clean_support_tickets(
    spark: SparkSession,
    data_dir: str,
    csv: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return typed tickets of known accounts, nulling invalid close times and scores."""
    return clean_table(read_export(spark, data_dir, csv), SUPPORT_TICKETS, date_formats)


def clean_churn_events(
    spark: SparkSession,
    data_dir: str,
    csv: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return typed churn events of known accounts, with lowercase reason codes."""
    return clean_table(read_export(spark, data_dir, csv), CHURN_EVENTS, date_formats)


def clean_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Write the five cleaned tables and the quality log, overwriting previous versions.

    ``output`` can then be used as the input directory of the analysis jobs.

    Returns per-table counts of rows read, rows removed by each rule and rows written.
    """
    output = resolve_output_folder(spark, output, "clean-export")
    audited = audit_export(read_export(spark, data_dir, csv), date_formats=date_formats)
    with Output(spark, output).update() as update:
        _stage_export(audited, update)
    audit_counts = union_all(
        audit.tally(audited[spec.name], spec) for spec in EXPORT_TABLES
    )
    output_tables = Warehouse(spark, output).read(EXPORT_TABLES)
    output_counts = row_counts(output_tables).toDF("table_name", "rows_out")
    return audit_counts.join(output_counts, "table_name").select(
        "table_name", "rows_in", *audit.REMOVALS, "rows_out"
    )


def audit_csv_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean the five CSV files and return a finding for each dropped record and nulled value.

    Writes the cleaned tables, plus the quality log, unparseable value counts and findings as CSV.
    """
    output = resolve_output_folder(spark, output, "csv-audit")
    raw_tables = read_csv_export(spark, data_dir)
    audited = audit_export(raw_tables, date_formats=date_formats)
    findings = materialize(audit.findings(raw_tables, audited), "findings")
    reports = {
        "findings": findings.orderBy("table_name", "record_no", "column_name"),
        "unreadable_value_counts": _count_unparseable_values(
            raw_tables, date_formats
        ).repartition(1),
    }
    with Output(spark, output).update() as update:
        run_concurrently(
            spark,
            partial(_stage_export, audited, update),
            *(
                partial(write_report, df, update.folder(name))
                for name, df in reports.items()
            ),
        )
    return findings


def data_quality_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Write and return the quality log, which counts the issues found during cleaning by type."""
    audited = audit_export(read_export(spark, data_dir, csv), date_formats=date_formats)
    return write_quality_log(
        audited, resolve_output_folder(spark, output, "quality-log")
    )


def rejected_export_rows(
    spark: SparkSession, data_dir: str, csv: bool = False
) -> DataFrame:
    """Return every raw record rejected during cleaning, with the rule that rejected it.

    Records are never rejected because of their dates, so date formats are not needed.
    """
    return audit.rejected_rows(read_export(spark, data_dir, csv)).drop("parent_id")


def unreadable_value_counts(
    spark: SparkSession,
    data_dir: str,
    csv: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Count the flags, numbers and dates that casting silently turns into nulls, per column."""
    return _count_unparseable_values(read_export(spark, data_dir, csv), date_formats)


def read_export(spark: SparkSession, folder: str, csv: bool) -> Tables:
    """Read the five raw tables from Parquet, or from CSV files with headers if ``csv`` is set."""
    return read_csv_export(spark, folder) if csv else read_raw_tables(spark, folder)


def write_quality_log(audited: Tables, output: str) -> DataFrame:
    """Overwrite the quality log in ``output`` and read it back."""
    spark = audited[ACCOUNTS.name].sparkSession
    with Output(spark, output).update() as update:
        stage_quality_log(audited, update)
    schema = "table_name string, issue string, issue_count bigint"
    return read_report(spark, f"{output}/{QUALITY_LOG}", schema)


def stage_quality_log(audited: Tables, update: AtomicUpdate) -> None:
    """Stage the quality log in ``update`` as a CSV with the columns table, issue and count."""
    # There are only 31 issue types, so write the log as a single small file.
    entries = audit.quality_log(audited).toDF("table", "issue", "count").repartition(1)
    write_report(
        entries.sortWithinPartitions("table", "issue"), update.folder(QUALITY_LOG)
    )


def _stage_export(audited: Tables, update: AtomicUpdate) -> None:
    run_concurrently(
        audited[ACCOUNTS.name].sparkSession,
        partial(stage_quality_log, audited, update),
        *(
            partial(update.replace, name, df)
            for name, df in kept_tables(audited).items()
        ),
    )


def _count_unparseable_values(
    raw_tables: Tables, date_formats: Sequence[str]
) -> DataFrame:
    return union_all(
        audit.unreadable_values(raw_tables, spec, date_formats)
        for spec in EXPORT_TABLES
    )
