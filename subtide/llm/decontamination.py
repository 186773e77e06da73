"""Detect and remove benchmark contamination in training text using only Spark SQL.

The benchmark's word windows (n-grams) are broadcast as a hash set. Every document window is probed
against it during the scan, and hash matches are verified by comparing the words. Only verified
matches are shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import math
import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from subtide.functions.columns import alias_exprs, unique_column_name, with_columns
from subtide.llm.corpus import ROW_KEY_EXPRS, ROW_KEY, join_annotations, replace_text
from subtide.llm.windows import assign_island_ids, window_words, word_windows
from subtide.sources.scratch import materialize

WINDOW = 10
MAX_BROADCAST_BYTES = 128 << 20

_DELIMITERS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_DELIMITERS}]+"
_BREAK = f"[{_DELIMITERS}]*"
_LOWERCASE_TEXT = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORDS = f"regexp_extract_all({_LOWERCASE_TEXT}, r'{_WORD}', 0) AS words"
_PHRASE = f"concat_ws(' ', {window_words('width')})"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate ``docs`` (doc_id, text) with each row's overlap with ``benchmark`` (item_id, text).

    Each item is split into sliding windows of ``window`` words; a shorter item is a single window.
    Adds ``n_words``; ``n_hit``, the number of words covered by a matching window; ``spans``, those
    words as zero-based, end-exclusive (start, end) offsets; and ``items``, the sorted ids of the
    matched items. A benchmark larger than ``max_broadcast_bytes`` is split into batches, with one
    scan of ``docs`` per batch.

    Null and empty texts have no words, and long texts are never truncated. Duplicate rows and rows
    with a null or duplicate doc_id each get the result for their own text. An item with a null id
    still matches but is omitted from ``items``. An empty benchmark matches nothing. Other columns
    are preserved unless an added column has the same name.
    """
    with_word_counts = with_columns(
        docs, n_words=f"CAST(regexp_count(coalesce(text, ''), r'{_WORD}') AS BIGINT)"
    )
    return with_columns(
        join_annotations(
            with_word_counts,
            _summarize_contamination(docs, benchmark, window, max_broadcast_bytes),
        ),
        n_hit="coalesce(n_hit, 0)",
        spans="coalesce(spans, array())",
        items="coalesce(items, array())",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` matches, preserving all columns."""
    hit_col = unique_column_name(docs, "hit")
    contamination = _summarize_contamination(docs, benchmark, window).selectExpr(
        *ROW_KEY, f"true AS {hit_col}"
    )
    return (
        join_annotations(docs, contamination).filter(f"{hit_col} IS NULL").drop(hit_col)
    )


def remove_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove matched words and their trailing delimiters, preserving all rows and columns."""
    spans_col = unique_column_name(docs, "spans")
    clean_text_col = unique_column_name(docs, "rest")
    contamination = _summarize_contamination(docs, benchmark, window).selectExpr(
        *ROW_KEY, f"spans AS {spans_col}"
    )
    clean_words_expr = (
        f"filter(regexp_extract_all(text, r'{_WORD}{_BREAK}', 0),"
        f" (_word, _at) -> NOT exists({spans_col}, _span -> _at >= _span.start AND _at < _span.end))"
    )
    clean_text_expr = f"concat(regexp_extract(text, r'^{_BREAK}', 0), array_join({clean_words_expr}, ''))"
    annotated = with_columns(
        join_annotations(docs, contamination),
        **{clean_text_col: f"IF({spans_col} IS NULL, NULL, {clean_text_expr})"},
    )
    return replace_text(annotated, clean_text_col, docs.columns)


def _summarize_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute ``n_hit``, ``spans`` and ``items`` for each contaminated document."""
    windows = materialize(_benchmark_windows(benchmark, window), "benchmark-windows")
    estimated_bytes, widths = windows.selectExpr(
        "coalesce(sum(64 + octet_length(phrase) + octet_length(to_json(items)) * 4), 1)",
        "collect_set(width)",
    ).first()
    num_batches = math.ceil(estimated_bytes / max_broadcast_bytes)
    batches = (
        windows.filter(f"pmod(window_hash, {num_batches}) = {batch_id}")
        for batch_id in range(num_batches)
    )
    matches = reduce(
        DataFrame.unionByName,
        (
            materialize(
                _match_windows(docs, batch, widths or [window]), "benchmark-hits"
            )
            for batch in batches
        ),
    )
    distinct_items_expr = "array_distinct(flatten(collect_set(items)))"
    return (
        assign_island_ids(matches, ROW_KEY, "start", "end")
        .groupBy(*ROW_KEY, "island")
        .agg(
            *alias_exprs(start="min(start)", end="max(end)", items=distinct_items_expr)
        )
        .groupBy(*ROW_KEY)
        .agg(
            *alias_exprs(
                n_hit="sum(end - start)",
                spans="sort_array(collect_list(struct(start, end)))",
                items=f"sort_array({distinct_items_expr})",
            )
        )
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct benchmark window with the ids of the items that contain it."""
    items = with_columns(
        benchmark.selectExpr("item_id", _WORDS).filter("size(words) > 0"),
        width=f"least(size(words), {window:d})",
    )
    return (
        with_columns(word_windows(items, "width"), phrase=_PHRASE)
        .groupBy("window_hash", "width", "phrase")
        .agg(*alias_exprs(items="sort_array(collect_set(item_id))"))
    )


def _match_windows(docs: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """Find verified matches of ``windows``, which the caller must keep small enough to broadcast."""
    probes = word_windows(docs.selectExpr(*ROW_KEY_EXPRS, _WORDS), min(widths))
    if len(widths) > 1:
        # Filter by prefix hash first to avoid hashing every window width at every word.
        prefix_hash_expr = f"xxhash64(slice(split(phrase, ' '), 1, {min(widths):d}))"
        prefixes = windows.select(
            *alias_exprs(window_hash=prefix_hash_expr, tried="width")
        ).distinct()
        prefix_matches = probes.join(broadcast(prefixes), "window_hash")
        probes = with_columns(
            prefix_matches, window_hash=f"xxhash64({window_words('tried')})"
        )
    return (
        probes.join(broadcast(windows), "window_hash")
        # Spark would add an equality predicate to the join key and build the phrase for every window.
        .filter(f"array_contains(array(phrase), {_PHRASE})")
        .selectExpr(*ROW_KEY, "start", "start + width AS end", "items")
        .distinct()
    )
