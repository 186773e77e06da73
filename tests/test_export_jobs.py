"""Tests for export-level jobs: CSV ingestion, analyses and dashboard outputs."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from subtide.__main__ import find_jobs
from subtide.concurrency import map_concurrently
from subtide.plans import analyses, cleaning, cleaning_sql, cleaning_steps, revenue
from subtide.schemas import ACCOUNTS, EXPORT_TABLES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    csv_records,
    run_sql,
    get_reference_sql,
    collect_tuples,
    write_csv_export,
    write_tables,
)


@pytest.fixture(scope="module")
def csv_dir(awkward_dir, tmp_path_factory) -> str:
    return write_csv_export(awkward_dir, tmp_path_factory.mktemp("sent") / "export")


def test_csv_input_matches_raw_table_input(spark, awkward_dir, csv_dir):
    def assert_job_matches_sql(job) -> None:
        assert_matches_sql(
            job(spark, csv_dir, csv=True), awkward_dir, get_reference_sql(job)
        )

    jobs = [getattr(cleaning, f"clean_{spec.name}") for spec in EXPORT_TABLES]
    map_concurrently(
        spark,
        assert_job_matches_sql,
        [*jobs, cleaning.data_quality_log, cleaning.unreadable_value_counts],
    )
    # Line numbers in the raw tables have gaps, so exclude line_no from the comparison.
    csv_rejected_df, raw_rejected_df = (
        cleaning.rejected_export_rows(spark, data_dir, is_csv).orderBy(
            "table_name", "line_no"
        )
        for data_dir, is_csv in ((csv_dir, True), (awkward_dir, False))
    )
    assert collect_tuples(csv_rejected_df.drop("line_no")) == collect_tuples(
        raw_rejected_df.drop("line_no")
    )


def test_custom_date_formats_count_as_readable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_accounts=[{"account_id": "a", "signup_date": "3.4.2024"}]
    )
    options = {"date_formats": ["d.M.yyyy"]}
    account = cleaning.clean_accounts(spark, data_dir, **options).first()
    assert str(account.signup_date) == "2024-04-03"
    counts_df = cleaning.unreadable_value_counts(spark, data_dir, **options)
    assert counts_df.filter("unreadable > 0").isEmpty()


def test_inapplicable_rule_error_names_supported_tables(spark, empty_dir):
    for job in (cleaning_steps.null_inverted_ranges, cleaning_steps.null_out_of_range):
        with pytest.raises(ValueError, match="Only subscriptions"):
            job(spark, empty_dir, ACCOUNTS)


def test_csv_audit_reports_all_data_loss(spark, awkward_dir, csv_dir, tmp_path):
    findings_df = cleaning.audit_csv_export(spark, csv_dir, str(tmp_path))
    assert_matches_sql(findings_df, awkward_dir, cleaning_sql.EXPORT_FINDINGS)
    assert len(set(collect_tuples(findings_df, "finding"))) == 8
    assert len(csv_records(f"{tmp_path}/findings")[1]) == findings_df.count()
    report_names = {"findings", "data_quality_log", "unreadable_value_counts"}
    assert {path.name for path in tmp_path.iterdir()} == report_names | set(
        cleaning_sql.CLEAN_TABLES
    )


def test_all_analyses_match_reference_sql_on_cleaned_tables(
    spark, awkward_dir, tmp_path
):
    output_dir = tmp_path / "output"
    summary_rows = collect_tuples(
        analyses.analyse_cleaned_export(spark, awkward_dir, str(output_dir))
    )
    reference_dir = write_tables(tmp_path / "written")
    sources = [output_dir / spec.name for spec in EXPORT_TABLES]
    for source in (*sources, Path(awkward_dir, "product_events.parquet")):
        pq.write_table(pq.read_table(source), f"{reference_dir}/{source.stem}.parquet")

    assert len(summary_rows) == 19
    for name, row_count, _ in summary_rows:
        _, expected = run_sql(reference_dir, get_reference_sql(find_jobs()[name]))
        actual = pq.read_table(output_dir / "analyses" / name).to_pylist()
        assert_same_rows([tuple(row.values()) for row in actual], expected)
        assert row_count == len(expected)
    kpis = revenue.headline_kpis(spark, str(output_dir)).first()
    assert ("headline_kpis", 1, Decimal(kpis.current_mrr)) in summary_rows
