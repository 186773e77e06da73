"""Exact row numbers, running totals, ntiles and medians without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from subtide.functions.columns import unpivot_expr, alias_exprs, with_columns
from subtide.sources.scratch import materialize


def with_row_numbers(df: DataFrame, block_expr: str) -> DataFrame:
    """Add a consecutive, 1-based row_no and the total count rows_in_all to a sorted DataFrame.

    ``block_expr`` is added as the ``block`` column. It must increase from one contiguous block of
    rows to the next, and each block must lie in one partition. The input is not shuffled. The
    generated ids depend on Spark's partitioning, so they are materialized before being reused.
    """
    indexed_df = materialize(
        with_columns(df, block=block_expr, _id="monotonically_increasing_id()"),
        "numbered",
    )
    # One row per partition or file split, regardless of the input row count.
    offsets_df = (
        indexed_df.groupBy("block")
        .agg(*alias_exprs(n="count(*)", first_id="min(_id)"))
        .selectExpr(
            "block",
            "sum(n) OVER (ORDER BY block) - n + 1 - first_id AS _shift",
            "sum(n) OVER () AS rows_in_all",
        )
    )
    joined_df = indexed_df.join(broadcast(offsets_df), "block")
    return with_columns(joined_df, row_no="_id + _shift").drop("_id", "_shift")


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum ``<col>_so_far`` and total ``<col>_in_all`` of ``sum_cols``.

    A global window would sort all rows in one task. Instead, the rows are range-partitioned, and
    each partition's running sum is offset by the totals of the preceding partitions. Spark samples
    the range boundaries nondeterministically, so the partitions are materialized before reuse.

    ``order_by`` must have no ties. ``within`` restarts the sums for each group; it requires
    non-null keys and a small, fixed number of groups.
    """
    partitioned_df = materialize(
        with_columns(
            df.repartitionByRange(*within, *order_by), _range="spark_partition_id()"
        ),
        "ranges",
    )
    partition_cols = [*within, "_range"]
    partition_by = f"PARTITION BY {', '.join(within)}" if within else ""
    # One row per shuffle partition and group, regardless of the input row count.
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(*alias_exprs(**{name: f"sum({name})" for name in sum_cols}))
        .selectExpr(
            *partition_cols,
            *(
                f"sum({c}) OVER ({partition_by} ORDER BY _range) - {c} AS _{c}_before"
                for c in sum_cols
            ),
            *(f"sum({c}) OVER ({partition_by}) AS {c}_in_all" for c in sum_cols),
        )
    )
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        f"{c}_so_far": F.sum(c).over(window) + col(f"_{c}_before") for c in sum_cols
    }
    return (
        partitioned_df.join(broadcast(offsets_df), partition_cols)
        .withColumns(sums)
        .drop("_range", *(f"_{name}_before" for name in sum_cols))
    )


def with_ntile(
    df: DataFrame, order_by: Sequence[str], num_buckets: int, output_col: str
) -> DataFrame:
    """Assign buckets like SQL ``ntile``: sizes differ by at most 1, with larger buckets first."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ranked_df = with_row_numbers(sorted_df, "spark_partition_id()")
    size = f"(rows_in_all div {num_buckets:d})"
    remainder = f"(rows_in_all % {num_buckets:d})"
    row_index = "(row_no - 1)"
    bucket = (
        f"IF({row_index} < {remainder} * ({size} + 1),"
        f" {row_index} div ({size} + 1), ({row_index} - {remainder}) div {size})"
    )
    return ranked_df.selectExpr(
        *df.columns, f"CAST({bucket} + 1 AS INT) AS {output_col}"
    )


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a (feature, median) row for each column with at least one non-null value.

    With an even number of values, the median is the mean of the middle two. Spark's built-in
    ``median`` would collect all distinct values of a column in one task.
    """
    as_doubles = {name: f"CAST({name} AS DOUBLE)" for name in columns}
    histogram_df = (
        df.selectExpr(unpivot_expr(as_doubles, "feature", "value"))
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(*alias_exprs(n="count(*)"))
    )
    return (
        running_totals(histogram_df, ["value"], ["n"], within=["feature"])
        .filter("2 * n_so_far >= n_in_all AND 2 * (n_so_far - n) <= n_in_all")
        .groupBy("feature")
        .agg(*alias_exprs(median="avg(value)"))
    )
