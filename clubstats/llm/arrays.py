"""Vectorized Arrow and NumPy helpers for processing batches of text within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clubstats.llm.corpus import null_to_empty

# Process texts in slices small enough for the intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 512

BATCH_BYTES = 4 << 20


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_bytes`` and at most ``SLICE_ROWS`` rows, never splitting a text."""
    row_sizes = np.maximum(pc.binary_length(texts).to_numpy(), max_bytes // SLICE_ROWS)
    slice_starts = find_run_starts(lengths_to_offsets(row_sizes)[:-1] // max_bytes)
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield texts[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, one slice at a time. Nulls are passed as empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(text_slice)
                for text_slice in iter_text_slices(texts.cast(pa.string()), max_bytes)
            ]
        )

    # Mark as nondeterministic so the optimizer doesn't duplicate the call in every filter and column that uses it.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(
        null_to_empty(text)
    )


def iter_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield record batches of about ``BATCH_BYTES``, for tasks whose output size is not bounded by their input."""
    rows = iter(rows)
    while True:
        batch_rows, n_bytes = [], 0
        for row in rows:
            batch_rows.append(row)
            n_bytes += sum(
                len(value) if isinstance(value, str | bytes) else 32 for value in row
            )
            if n_bytes >= BATCH_BYTES:
                break
        if not batch_rows:
            return
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, using Arrow batches for transfer to and from Python."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        return iter_record_batches(func(rows), schema)

    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. The array must not contain nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_arrays(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split an array at ``starts`` into binary values, which are much cheaper to shuffle than one row per number."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_arrays(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of the packed arrays and the length of each array."""
    data, offsets = get_utf8_buffers(packed.cast(pa.binary()).combine_chunks())
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts = find_run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def lookup_sorted_indices(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return each value's index in the ascending array ``sorted_keys``, or ``len(sorted_keys)`` if not found."""
    indices = np.searchsorted(sorted_keys, values)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != values] = len(sorted_keys)
    return indices


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
