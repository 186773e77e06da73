"""Tests that results are independent of the input tables' file layout."""

import pytest

from subtide.concurrency import map_concurrently
from subtide.plans import accounts, cleaning, external, streams
from subtide.schemas import ALL_TABLES, EXPORT_TABLES, TableSpec
from subtide.sources.files import escape_glob
from tests.helpers import assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Rewrite each input table as multiple files, partitioned by a column outside its schema."""
    output_dir = tmp_path_factory.mktemp("partitioned")

    def write_partitioned(spec: TableSpec) -> None:
        df = spark.read.parquet(f"{escape_glob(awkward_dir)}/{spec.name}.parquet")
        sharded_df = df.selectExpr(
            "*", f"pmod(hash({spec.key}), 3) AS shard"
        ).repartition(2)
        sharded_df.write.partitionBy("shard").parquet(
            f"{output_dir}/{spec.name}.parquet"
        )

    map_concurrently(
        spark, write_partitioned, [*ALL_TABLES, *(spec.raw for spec in EXPORT_TABLES)]
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        accounts.account_features,
        cleaning.clean_feature_usage,
        external.load_external_database,
        streams.stream_usage_ingest,
        streams.stream_monthly_mrr,
    ],
)
def test_partitioned_input_matches_reference_sql(
    spark, awkward_dir, partitioned_dir, job
):
    assert_matches_sql(job(spark, partitioned_dir), awkward_dir, get_reference_sql(job))


def test_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="subscriptions.parquet"):
        streams.stream_monthly_mrr(spark, str(tmp_path))
