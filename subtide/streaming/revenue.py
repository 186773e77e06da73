"""Maintain the monthly MRR series from a stream of subscription records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subtide.operators.revenue import aggregate_monthly_bookings, build_mrr_series
from subtide.sources.outputs import AtomicUpdate, read_output
from subtide.sources.scratch import cached
from subtide.streaming.batches import start_micro_batches


def read_monthly_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """Read active, new and churned MRR per month."""
    metrics_ddl = (
        "active_mrr decimal(22,2), new_mrr decimal(22,2), churned_mrr decimal(22,2)"
    )
    return read_output(
        spark, f"{folder}/monthly_mrr", f"month_start date, {metrics_ddl}"
    )


def maintain_monthly_mrr(
    subscriptions_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``monthly_mrr`` table. Each subscription must arrive exactly once.

    The state is one row of bookings per month, from which every batch recomputes the full series.
    """

    def recompute_mrr(bookings_df: DataFrame, update: AtomicUpdate) -> None:
        with cached(bookings_df):
            update.replace("monthly_mrr", build_mrr_series(bookings_df))

    return start_micro_batches(
        aggregate_monthly_bookings(subscriptions_df),
        folder,
        "complete",
        recompute_mrr,
        trigger_interval,
    )
