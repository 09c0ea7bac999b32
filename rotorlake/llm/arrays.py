"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

# Keep packed rows small, since Parquet readers and writers batch thousands of rows at a time.
RECORDS_PER_ROW = 1024


def hash64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each integer."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    hashes = (hashes ^ (hashes >> 30)) * _MIX_FIRST
    hashes = (hashes ^ (hashes >> 27)) * _MIX_SECOND
    return hashes ^ (hashes >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with `0 <= j < counts[i]`, in order, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    offsets = np.cumsum(counts, dtype=np.int64) - counts
    return group_ids, np.arange(len(group_ids)) - offsets[group_ids]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split non-null texts into slices that exceed `target_bytes` by at most one text."""
    _, offsets = flatten_bytes(texts)
    for start, end in pairwise([*run_starts(offsets[:-1] // target_bytes), len(texts)]):
        yield slice(start, end)


def get_packed_schema(record_dtype: np.dtype) -> str:
    """Return the Spark schema of the `pack_records` output for the given dtype."""
    return ", ".join(
        ["key bigint", *(f"{field} binary" for field in record_dtype.names)]
    )


def pack_records(
    records: np.ndarray, keys: np.ndarray, per_row: int | None = RECORDS_PER_ROW
) -> pa.RecordBatch:
    """Pack records into rows by key, with one binary column per field, preserving order per key.

    Packed rows shuffle much faster and take far less space than one row per record.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order].astype(np.int64)
    starts = run_starts(keys)
    if per_row:
        starts = np.union1d(starts, np.arange(0, len(keys), per_row))
    columns = {"key": pa.array(keys[starts])}
    for field in records.dtype.names:
        offsets = np.append(starts, len(keys)) * records.dtype[field].itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(records[field][order].view(np.uint8)),
        ]
        columns[field] = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).cast(pa.binary())
    return pa.record_batch(columns)


def unpack_records(
    packed: pa.Table | pa.RecordBatch, record_dtype: np.dtype
) -> np.ndarray:
    """Unpack `pack_records` output into a structured array with only the `record_dtype` fields."""
    records = None
    for field in record_dtype.names:
        chunks = [
            flatten_bytes(chunk)[0] for chunk in pa.chunked_array(packed[field]).chunks
        ]
        values = np.frombuffer(b"".join(chunks), record_dtype[field])
        if records is None:
            records = np.empty(len(values), record_dtype)
        records[field] = values
    return records
