"""Tests for distributed operators and physical query plans."""

import itertools
import random
import re
import statistics
from collections import Counter

import pytest

from subtide.__main__ import find_jobs
from subtide.operators.accounts import with_shared_aggregates
from subtide.operators.ordering import exact_medians, running_totals, with_ntile
from subtide.operators.skew import find_hot_keys, salted_join
from subtide.plans import product, revenue
from subtide.plans.reports import BUSINESS_REPORTS
from subtide.sources import scratch
from subtide.sources.parquet import read_tables
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    settings,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def lopsided(spark):
    """Return 60,000 skewed rows: a third share one hot key and a third have a null key."""
    key_sql = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(60_000).selectExpr("id", key_sql)


@pytest.fixture
def lookup(spark):
    return spark.range(30_000).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, lookup, how):
    joined_df = salted_join(lopsided, lookup, ["key"], how, spread_by="id")
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(lopsided.join(lookup, "key", how))
    )


def test_salted_join_distributes_hot_and_null_keys(lopsided, lookup):
    joined_df = salted_join(lopsided, lookup, ["key"], "left", spread_by="id")
    partition_ids_df = joined_df.selectExpr("spark_partition_id() AS task", "value")
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 5
    assert collect_tuples(find_hot_keys(lopsided, ["key"])) == [(7, 21), (None, 20)]


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    amounts = [rng.randint(-5, 9) for _ in range(500)]
    df = spark.createDataFrame(
        list(enumerate(amounts)), "place int, amount int"
    ).repartition(5)
    totals_df = running_totals(df, ["place"], ["amount"]).orderBy("place")
    assert collect_tuples(totals_df, "amount_so_far", "amount_in_all") == [
        (running_total, sum(amounts)) for running_total in itertools.accumulate(amounts)
    ]


@pytest.mark.parametrize("size", [1, 3, 6, 8, 1001])
def test_with_ntile_matches_spark_ntile(spark, size):
    df = spark.range(size).selectExpr("id", "id % 3 AS errors")
    expected_df = df.selectExpr("*", "ntile(4) OVER (ORDER BY errors, id)")
    assert_same_rows(
        collect_tuples(with_ntile(df, ["errors", "id"], 4, "quartile")),
        collect_tuples(expected_df),
    )


def test_medians_are_exact(spark):
    rng = random.Random(2)
    columns = {
        "even": [1, 2, 3, 4],
        "odd": [5, 1, 9],
        "repeats": [0] * 60 + [7] * 59,
        "halves": [0] * 60 + [7] * 60,
        "spread": [rng.randint(-999, 999) for _ in range(400)],
    }
    rows = list(itertools.zip_longest(*columns.values(), []))
    df = spark.createDataFrame(
        rows, ", ".join(f"{name} int" for name in [*columns, "blank"])
    )
    assert dict(collect_tuples(exact_medians(df, df.columns))) == {
        name: statistics.median(values) for name, values in columns.items()
    }


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


ANALYSES = {
    name: job
    for name, job in find_jobs().items()
    if job.__module__.split(".")[-1]
    in ("accounts", "revenue", "churn", "product", "support", "dashboard", "quality")
}


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_python_udfs_cross_joins_and_collect_aggregates(
    spark, sample_dir, capsys, name
):
    plan = get_query_plan(ANALYSES[name](spark, sample_dir), capsys)
    assert not re.search("Python|Cartesian|NestedLoop|collect_list|collect_set", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = get_query_plan(revenue.headline_kpis(spark, sample_dir), capsys)
    assert "PushedFilters: [IsNull(end_date)]" in plan
    assert "struct<account_id:string,end_date:date,mrr_amount:decimal(12,2)>" in plan


def test_largest_tables_are_scanned_once(spark, sample_dir, capsys):
    for job in (
        product.event_funnel,
        product.approx_monthly_funnel,
        revenue.mrr_waterfall,
    ):
        assert get_query_plan(job(spark, sample_dir), capsys).count("ReadSchema") == 1


def test_approx_feature_reach_scans_usage_once(spark, sample_dir, capsys):
    assert (
        get_query_plan(product.approx_feature_reach(spark, sample_dir), capsys).count(
            "ReadSchema"
        )
        == 2
    )


@pytest.mark.parametrize(
    ("job", "scans"), [("clean_export", 2), ("rejected_export_rows", 1)]
)
def test_cleaning_avoids_redundant_export_scans(
    spark, sample_dir, capsys, monkeypatch, job, scans
):
    def explain_and_store(df, *args):
        df.explain("formatted")
        return original_store(df, *args)

    original_store = scratch.store
    monkeypatch.setattr(scratch, "store", explain_and_store)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = get_query_plan(find_jobs()[job](spark, sample_dir), capsys)
    # Deduplicate scans within each plan: a repeated scan feeds a reused broadcast and runs once.
    scan_pattern = r"(raw_\w+)\.parquet]\s+(.*)"
    scans_per_plan = (
        set(re.findall(scan_pattern, plan)) for plan in plans.split("== Physical")
    )
    scan_counts = Counter(
        table for plan_scans in scans_per_plan for table, _ in plan_scans
    )
    assert len(scan_counts) == 5 and max(scan_counts.values()) == scans


def test_reports_with_shared_aggregates_skip_usage_scan(spark, sample_dir, capsys):
    tables = with_shared_aggregates(read_tables(spark, sample_dir))
    for report in BUSINESS_REPORTS.values():
        assert "usage_count" not in get_query_plan(report(tables), capsys)
