"""Pack small records into one row of arrays per destination to reduce shuffle cost.

Spark's shuffle overhead is mostly per row. A task with many records for each destination sends
them as parallel arrays instead, which the receiving task flattens.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subtide.llm.words import run_starts


def pack(block: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group by ``block`` and collect each column's values into an array, preserving their order."""
    order = np.argsort(
        block.astype(np.min_scalar_type(block.max(initial=0))), kind="stable"
    )
    offsets = run_starts(block[order])
    arrays = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"block": block[order[offsets]].astype(np.int64), **arrays})


def unpack(table: pa.Table | pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Flatten each of the given array columns into a NumPy array."""
    return [
        pc.list_flatten(table[name]).to_numpy(zero_copy_only=False) for name in columns
    ]


def parent_row_indices(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Return the source row index of each value returned by ``unpack``."""
    lengths = pc.list_value_length(table[column]).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(table.num_rows), lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an array column from flat ``values`` and the start offset of each row."""
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), values
    )
