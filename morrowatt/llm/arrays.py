"""Small NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_SCHEMA = "cell int, records binary"


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + length)``, returning each element's range index and value."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - np.cumsum(lengths))[range_ids],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices that each exceed ``budget`` by at most the cost of their last item."""
    boundaries = np.append(
        run_starts((np.cumsum(costs) - costs) // budget), len(costs)
    ).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``column``."""
    for batch in batches:
        for row_slice in slice_by_cost(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def pack_records(columns: Sequence[np.ndarray], cells: np.ndarray) -> pa.RecordBatch:
    """Pack many small records into one ``PACKED_SCHEMA`` row per cell to reduce per-row shuffle overhead.

    Each payload stores the first byte of every record, then the second, and so on, which compresses much better.
    """
    order = np.argsort(cells, kind="stable")
    byte_planes = [
        column.take(order).view(np.uint8).reshape(-1, column.itemsize).T
        for column in columns
    ]
    matrix = np.concatenate(
        byte_planes, out=np.empty((sum(map(len, byte_planes)), len(order)), np.uint8)
    )
    starts = run_starts(cells := cells.take(order))
    payloads = [
        np.ascontiguousarray(chunk).tobytes()
        for chunk in np.split(matrix, starts, axis=1)[1:]
    ]
    return pa.record_batch(
        {
            "cell": pa.array(cells[starts], pa.int32()),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed: pa.Table, dtypes: Sequence[type]) -> list[np.ndarray]:
    """Deserialize the output of ``pack_records`` into one array per column."""
    ends = np.cumsum([np.dtype(dtype).itemsize for dtype in dtypes])
    chunks = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(ends[-1], -1)
        for payload in packed["records"]
    ]
    byte_planes = np.split(np.concatenate(chunks, axis=1), ends)
    return [
        np.stack(column_planes, axis=1).view(dtype).ravel()
        for column_planes, dtype in zip(byte_planes, dtypes)
    ]
