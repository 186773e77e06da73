"""Parse the records of one large CSV file, or a folder of them, in parallel.

Spark's CSV reader can split a file across tasks or allow line breaks in quoted fields, but not
both, and free-text feedback contains line breaks. The file is therefore read as lines, twice. The
first pass determines whether each block starts inside quotes and how many records precede it. The
second concatenates each record's lines within the partition; only the few records that cross a
block or batch boundary are shuffled.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from subtide.functions import csv_text
from subtide.functions.columns import alias_exprs, with_columns
from subtide.sources.files import escape_glob
from subtide.sources.scratch import materialize

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Longer records are assumed to be the text between two stray quotes.
MAX_RECORD_BYTES = 16 << 20

_QUOTED, _BARE = '(?:[^"]|"")*', '(?:[^",][^,]*)?'
_OPENS = f'(?:(?:"{_QUOTED}")?{_BARE},)*"{_QUOTED}$'
_STAYS_OPEN = f'{_QUOTED}(?:$|"{_BARE},{_OPENS})'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return (file, line_no, fields) for each record of a file, or of a folder's top-level files.

    Each file's header has line_no 0. Data records are numbered consecutively across files, in
    file name order. Empty lines are skipped.
    """
    lines_df = spark.read.text(escape_glob(path), lineSep="\n").selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "CAST(value AS BINARY) AS line",
    )
    schema = "file string, block long, given int, inside int, records long"
    transitions = lines_df.mapInArrow(_track_quote_state, schema).collect()
    transitions.sort(
        key=lambda transition: (unquote(transition.file), transition.block)
    )
    start_states, record_offset = {}, 0
    for file, file_transitions in groupby(
        transitions, lambda transition: transition.file
    ):
        in_quotes, record_count = 0, 0
        # Each block has one row per possible initial quote state; use the one that matches.
        for transition in file_transitions:
            if (
                file,
                transition.block,
            ) not in start_states and transition.given == in_quotes:
                start_states[file, transition.block] = (
                    record_offset,
                    in_quotes,
                    record_count,
                )
                in_quotes = transition.inside
                record_count = record_count + transition.records
        if in_quotes:
            raise ValueError(f"{file_path(path, file)} ends inside a quoted field.")
        record_offset += max(record_count - 1, 0)
    schema = "file string, line_no long, cut_at long, text binary"
    record_text_df = lines_df.mapInArrow(partial(_join_lines, start_states), schema)
    parsed_df = materialize(
        _split_records(record_text_df, "IF(cut_at IS NULL, text, NULL)").selectExpr(
            "file",
            "line_no",
            "fields",
            "cut_at",
            "IF(cut_at IS NULL, NULL, text) AS text",
        ),
        "csv-records",
    )
    fragments_by_record = parsed_df.filter("cut_at IS NOT NULL").groupBy(
        "file", "line_no"
    )
    sizes_df = fragments_by_record.agg(*alias_exprs(size="sum(length(text))"))
    if oversized := sizes_df.filter(f"size > {MAX_RECORD_BYTES}").first():
        raise ValueError(
            f"Record {oversized.line_no} of {path} has {oversized.size} bytes; a stray quote?"
        )
    sorted_fragments_sql = (
        "CAST(array_sort(collect_list(struct(cut_at, text))).text AS ARRAY<STRING>)"
    )
    reassembled_df = _split_records(
        fragments_by_record.agg(
            *alias_exprs(text=rf"array_join({sorted_fragments_sql}, '\n')")
        ),
        "text",
    )
    complete_df = parsed_df.filter("cut_at IS NULL")
    output_columns = ("file", "line_no", "fields")
    return complete_df.select(*output_columns).union(
        reassembled_df.select(*output_columns)
    )


def file_path(path: str, file: str) -> str:
    """Return the display path of a ``file`` that ``read_records`` found at ``path``."""
    name = unquote(file)
    return path if name in ("", path.rpartition("/")[2]) else f"{path}/{name}"


def _split_records(rows: DataFrame, text: str) -> DataFrame:
    strip_cr_sql = (
        r"IF(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    records_df = with_columns(
        with_columns(rows, record=f"CAST({text} AS STRING)"), record=strip_cr_sql
    )
    return with_columns(records_df, fields=csv_text.split_fields("record"))


class _BlockLines:
    """Consecutive lines of one block, with the quote state transition of each line."""

    def __init__(self, file: str, block: int, texts: pa.Array):
        self.file = file
        self.block = block
        self.texts = texts
        self._opens, stays_open, self._empty = (
            pc.match_substring_regex(texts, f"^{pattern}").to_numpy(
                zero_copy_only=False
            )
            for pattern in (_OPENS, _STAYS_OPEN, r"\r?$")
        )
        # These lines end in the same state regardless of the initial one. Others toggle or keep it.
        self._settles = self._opens == stays_open

    def follow(self, starts_in_quotes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the quote state before each line and after the last, and a record start mask."""
        toggle_counts = np.cumsum(self._opens)
        reset_offsets = np.maximum.accumulate(
            np.where(self._settles, toggle_counts - self._opens, -starts_in_quotes)
        )
        in_quotes = np.append(
            starts_in_quotes, (toggle_counts - reset_offsets) % 2
        ).astype(bool)
        return in_quotes, ~in_quotes[:-1] & ~self._empty


def _group_lines_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockLines]:
    for batch in batches:
        files = batch["file"]
        blocks = batch["block"].to_numpy()
        is_block_start = np.diff(blocks, prepend=-1) != 0
        is_block_start[1:] |= pc.not_equal(files[1:], files[:-1]).to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise([*np.flatnonzero(is_block_start), len(blocks)]):
            yield _BlockLines(
                files[start].as_py(), int(blocks[start]), batch["line"][start:end]
            )


def _track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    transitions = {}
    for lines in _group_lines_by_block(batches):
        for initial_state in (0, 1):
            key = lines.file, lines.block, initial_state
            quote_state, record_count = transitions.get(key, (initial_state, 0))
            in_quotes, is_record_start = lines.follow(quote_state)
            transitions[key] = int(in_quotes[-1]), record_count + int(
                is_record_start.sum()
            )
    field_types = {
        "block": pa.int64(),
        "given": pa.int32(),
        "inside": pa.int32(),
        "records": pa.int64(),
    }
    rows = [(*key, *transition) for key, transition in transitions.items()]
    row_type = pa.struct({"file": pa.string(), **field_types})
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _join_lines(
    starts: dict[int, tuple[int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each record's text, as fragments ordered by ``cut_at`` if it crosses a boundary."""
    states = {}
    for lines in _group_lines_by_block(batches):
        block_key = lines.file, lines.block
        record_offset, *start_state = starts[block_key]
        quote_state, record_count, position = states.get(block_key) or (
            *start_state,
            2 * lines.block,
        )
        in_quotes, is_record_start = lines.follow(quote_state)
        record_numbers = record_count + np.cumsum(is_record_start) - 1
        states[block_key] = (
            int(in_quotes[-1]),
            int(record_numbers[-1]) + 1,
            position + len(record_numbers),
        )
        line_indices = np.flatnonzero(in_quotes[:-1] | is_record_start)
        boundaries = np.append(
            np.flatnonzero(np.diff(record_numbers[line_indices], prepend=-1)),
            len(line_indices),
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, lines.texts.take(line_indices)), b"\n"
        )
        first_lines = line_indices[boundaries[:-1]]
        last_lines = line_indices[boundaries[1:] - 1]
        within_limit = pc.binary_length(texts).to_numpy() <= MAX_RECORD_BYTES
        cut_at = pa.array(
            position + first_lines,
            mask=is_record_start[first_lines]
            & ~in_quotes[last_lines + 1]
            & within_limit,
        )
        file = pa.repeat(lines.file, len(first_lines))
        line_no = np.where(
            record_numbers[first_lines] > 0,
            record_offset + record_numbers[first_lines],
            0,
        )
        yield pa.record_batch(
            {"file": file, "line_no": line_no, "cut_at": cut_at, "text": texts}
        )
