"""Executor-side helpers that convert Arrow text batches into arrays of word hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BYTES_PER_ROW = 64


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
        starts = run_starts((np.cumsum(sizes) - sizes) // target_bytes)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain this task's peak memory.
    pa.default_memory_pool().release_unused()


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Split each text on ASCII whitespace and return the 64-bit hashes of its words, in order."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = codes != encoded.dictionary.index("").as_py()
    bounds = np.concatenate([[0], np.cumsum(is_word)])[tokens.offsets.to_numpy()]
    words = hashes[codes[is_word]]
    return [words[start:end] for start, end in pairwise(bounds.tolist())]


def hash_terms(texts: pa.Array) -> list[np.ndarray]:
    """Like ``hash_words``, but hash lowercased sequences of Unicode letters, marks and digits."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    validity, offsets, data = lowercased.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_SYMBOLS_TO_SPACES))
    return hash_words(
        pa.Array.from_buffers(
            lowercased.type, len(texts), [validity, offsets, normalized]
        )
    )


_SYMBOLS_TO_SPACES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)
