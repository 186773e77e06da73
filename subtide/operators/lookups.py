"""Choose between broadcast and shuffle joins based on a table's measured size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from subtide.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_FILE_BYTES = 16 << 20

# Broadcasts are built in the driver heap and share it, so a small heap lowers the row limit.
_HEAP_BYTES_PER_ROW = 4_096
_TOO_SMALL_TO_COUNT_BYTES = 128 << 10


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Check whether a materialized table's file size and row count are within broadcast limits."""
    file_bytes = int(
        str(materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    max_heap_bytes = materialized_df.sparkSession._jvm.Runtime.getRuntime().maxMemory()
    max_rows = min(MAX_BROADCAST_ROWS, max_heap_bytes // _HEAP_BYTES_PER_ROW)
    if file_bytes > MAX_BROADCAST_FILE_BYTES:
        return False
    return (
        file_bytes <= _TOO_SMALL_TO_COUNT_BYTES or materialized_df.count() <= max_rows
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it passes ``fits_broadcast``.

    Larger tables use a shuffle join. Because they are read directly from files, adaptive query
    execution (AQE) can split skewed partitions on the other side of the join.
    """
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join once and apply ``broadcast_if_small``."""
    return broadcast_if_small(materialize(rows, label))
