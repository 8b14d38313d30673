"""NumPy kernels shared by the text operators: chunks of text, words, ragged arrays.

A chunk is one byte buffer that holds several whole texts back to back, with the
offsets where each text starts.  Kernels work on the whole buffer at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one kernel call works on.  A longer text forms a chunk alone.
CHUNK_BYTES = 4 * 1024 * 1024
# For kernels that keep a dozen numbers for every byte.
SMALL_CHUNK_BYTES = 512 * 1024


def text_chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES,
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their texts as one byte array and len+1 offsets; null is empty."""
    # Python workers live on from task to task, so what Arrow keeps spare of earlier batches adds up.
    pa.default_memory_pool().release_unused()
    text = batch.column(column).cast(pa.large_string())
    if text.null_count:
        text = pc.fill_null(text, "")
    _, offsets, data = text.buffers()
    if len(text) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(text):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield (batch.slice(low, high - low), data[offsets[low]:offsets[high]],
               offsets[low:high + 1] - offsets[low])
        low = high


def count_in_rows(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set within each row of a ragged array."""
    at = np.flatnonzero(flags)
    return np.diff(np.searchsorted(at, offsets))


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of each row of a ragged array; an empty row sums to 0."""
    running = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return running[offsets[1:]] - running[offsets[:-1]]


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """The row of every element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def take_rows(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows of a ragged array, back to back, and their offsets."""
    lengths = np.diff(offsets)[rows]
    out = offsets_of(lengths)
    return values[np.repeat(offsets[rows] - out[:-1], lengths) + np.arange(out[-1])], out


def binary_rows(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Ragged bytes as an Arrow array, without copying the bytes."""
    offsets = np.ascontiguousarray(offsets, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def is_separator(data: np.ndarray) -> np.ndarray:
    """White space between words: the space and the control characters 09 to 0D."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a chunk, and per text the offsets into them."""
    inside = ~is_separator(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)
