"""Helpers for unioning DataFrames and combining single-row aggregates."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from subtide.functions.columns import alias_exprs


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row aggregates into one row, computing them in parallel."""
    unioned_df = union_all(aggregate_dfs)
    return unioned_df.agg(
        *alias_exprs(**{name: f"max({name})" for name in unioned_df.columns})
    )
