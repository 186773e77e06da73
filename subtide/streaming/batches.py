"""Run a stream as micro-batches with exactly-once writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subtide.functions.columns import alias_exprs
from subtide.sources.files import Folder
from subtide.sources.outputs import Output, AtomicUpdate

# Per-key aggregates over a batch from ``with_running_counts``: the key's row count in this batch,
# and whether this is the first batch to contain the key.
BATCH_ROW_COUNT = "count_if(_seen IS NULL)"
IS_NEW_KEY = f"max(_seen) = {BATCH_ROW_COUNT}"

_LAST_BATCH = "_last_batch"

# State grows with the number of distinct ids, so keep it on disk and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_running_counts(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the stream with its running counts: in update mode, one extra row per key in a batch.

    The state holds only keys and counts. Unlike dropDuplicates, the count is partially aggregated
    before the shuffle, so a hot key does not overload a single task.
    """
    counts_df = stream_df.groupBy(*keys).agg(*alias_exprs(_seen="count(*)"))
    return stream_df.unionByName(counts_df, allowMissingColumns=True)


def start_micro_batches(
    stream_df: DataFrame,
    folder: str,
    output_mode: str,
    apply_batch: Callable[[DataFrame, AtomicUpdate], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that updates the tables in ``folder`` atomically through ``apply_batch``.

    The batch id is committed with each update, so a batch replayed after a restart is detected and
    skipped. ``trigger_interval`` is an interval such as '5 minutes'. Without it, the query
    processes all available data and stops.
    """
    spark = stream_df.sparkSession
    output = Output(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if Folder(spark, folder).names(_LAST_BATCH) == [str(batch_id)]:
            # An aggregation commits its state only when its batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.update() as update:
            apply_batch(batch_df, update)
            Folder(spark, update.folder(_LAST_BATCH)).add_marker(str(batch_id))
        output.prune()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/_checkpoint").start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless set otherwise."""
    defaults = {
        k: v for k, v in _STATE_SETTINGS.items() if spark.conf.get(k, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)
