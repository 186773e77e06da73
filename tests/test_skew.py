"""Tests that shuffle partitions stay balanced when a third of each table shares one hot key."""

from collections.abc import Iterator

import pytest

from subtide.plans import (
    accounts,
    churn,
    cleaning,
    dashboard,
    product,
    quality,
    revenue,
)
from subtide.schemas import ACCOUNTS, ALL_TABLES, EXPORT_TABLES, TableSpec
from tests.helpers import LARGE_DATA_SETTINGS, settings

ACCOUNT_ROWS, CHILD_ROWS = 30_000, 60_000
# Ignore smaller shuffles: they hold aggregates (e.g. one row per month) that may land in one partition.
MIN_SIGNIFICANT_BYTES = 150_000


def synthetic_value_sql(spec: TableSpec, column: str, dtype: str) -> str:
    hash_sql = f"abs(hash(id, '{column}'))"
    if column == spec.key:
        return "id"
    if column in spec.id_columns:
        return f"IF(id % 3 = 0, 1, {hash_sql} % {ACCOUNT_ROWS})"
    if column in spec.times:
        return f"date_add(DATE '2024-01-01', {hash_sql} % 300)"
    return (
        f"{hash_sql} % {2 if column in spec.flags else 3 if dtype == 'string' else 90}"
    )


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """Write tables with skewed foreign keys. In raw tables, another third of rows share a primary key."""
    output_dir = tmp_path_factory.mktemp("skewed")
    for spec in ALL_TABLES:
        ids_df = spark.range(
            ACCOUNT_ROWS if spec is ACCOUNTS else CHILD_ROWS, numPartitions=2
        )
        column_exprs = {
            name: synthetic_value_sql(spec, name, dtype)
            for name, dtype in spec.columns.items()
        }
        typed_exprs = (
            f"CAST({column_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in spec.columns.items()
        )
        ids_df.selectExpr(*typed_exprs).write.parquet(
            f"{output_dir}/{spec.name}.parquet"
        )
        if spec in EXPORT_TABLES:
            column_exprs[spec.key] = "IF(id % 3 = 2, 2, id)"
            string_exprs = (
                f"CAST({expr} AS STRING) AS {name}"
                for name, expr in column_exprs.items()
            )
            raw_df = ids_df.selectExpr("id AS line_no", *string_exprs)
            raw_df.write.parquet(f"{output_dir}/{spec.raw.name}.parquet")
    return str(output_dir)


def iter_shuffle_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes, in bytes, of each shuffle in an executed physical plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from iter_shuffle_sizes(child)


def get_max_partition_share(spark, build_df) -> float:
    """Return the largest fraction of any significant shuffle's bytes held by one of its eight partitions."""
    with settings(spark, LARGE_DATA_SETTINGS):
        execution = build_df()._jdf.queryExecution()
        execution.toRdd().count()
    shuffles = iter_shuffle_sizes(execution.executedPlan())
    return max(
        max(sizes) / sum(sizes)
        for sizes in shuffles
        if sum(sizes) > MIN_SIGNIFICANT_BYTES
    )


def test_detects_skew_in_unsalted_join(spark, skewed_dir):
    usage_df = spark.read.parquet(f"{skewed_dir}/feature_usage.parquet")
    subscriptions_df = spark.read.parquet(f"{skewed_dir}/subscriptions.parquet")
    assert (
        get_max_partition_share(
            spark, lambda: usage_df.join(subscriptions_df, "subscription_id")
        )
        > 1 / 3
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_feature_usage,
        cleaning.rejected_export_rows,
        quality.warehouse_quality_checks,
        accounts.account_360,
        accounts.segment_scorecard,
        revenue.monthly_mrr_by_segment,
        revenue.mrr_movements,
        churn.churn_reason_drilldown,
        churn.cohort_retention,
        product.feature_adoption,
        product.approx_feature_reach,
        product.event_funnel,
        product.early_activation,
        dashboard.product_kpis,
    ],
)
def test_jobs_avoid_shuffle_skew(spark, skewed_dir, job):
    assert get_max_partition_share(spark, lambda: job(spark, skewed_dir)) < 1 / 4


def test_quartile_ranking_uses_balanced_range_partitions(spark, skewed_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        partition_files = churn.churn_by_error_quartile(spark, skewed_dir).inputFiles()
    row_counts = [spark.read.parquet(path).count() for path in partition_files]
    assert sum(row_counts) == ACCOUNT_ROWS and max(row_counts) < ACCOUNT_ROWS / 4
