"""Sliding word windows (n-grams) in pure Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from subtide.functions.columns import with_columns


def word_windows(df: DataFrame, width: int | str) -> DataFrame:
    """Explode ``words`` into one row per sliding window of size ``width`` (a number or a column).

    Adds a zero-based ``start`` and ``window_hash``. Avoids higher-order functions so that the
    windows and a broadcast join on them compile into one codegen loop that never copies the array.
    """
    starts = f"IF(size(words) >= {width}, sequence(0, size(words) - {width}), NULL)"
    return with_columns(
        with_columns(df, start=f"explode({starts})"),
        window_hash=f"xxhash64({window_words(width)})",
    )


def window_words(width: int | str) -> str:
    """Return a SQL expression for the words in the window of a ``word_windows`` row."""
    return f"slice(words, start + 1, {width})"


def assign_island_ids(
    df: DataFrame, partition_cols: Sequence[str], start: str, end: str
) -> DataFrame:
    """Add an ``island`` id shared by rows whose ``start`` to ``end`` ranges overlap or touch.

    This is the gaps-and-islands pattern. Ids are assigned per ``partition_cols`` group, such as a
    single document.
    """
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {start}, {end}"
    prev_max_end = f"max({end}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = with_columns(df, island=f"IF({start} <= {prev_max_end}, 0, 1)")
    return with_columns(flagged, island=f"sum(island) OVER ({window_spec})")
