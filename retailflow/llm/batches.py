"""Utilities for running NumPy code over text columns in size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from retailflow.runtime import new_scratch_path
from retailflow.sources.files import FileSystemClient

SLICE_BYTES = 1 << 20
_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, so they do not need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, _PACKAGE)}.zip"
    FileSystemClient(spark).write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, max_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of each batch.

    Each slice holds about `max_size` bytes (or list elements) of the first column. `func` must be
    deterministic. The UDF is marked nondeterministic only to stop Spark from evaluating it twice
    when filtering on its result.
    """
    ship_library(SparkSession.active())

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], max_size):
                yield func(*(column[row_slice] for column in columns))
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def iter_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a string or list array with at most `max_size` bytes or elements each.

    An oversized value gets its own slice.
    """
    offsets, start = get_offsets(values), 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of a string or list array, including the final end offset."""
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    count = values.offset + len(values) + 1
    raw_offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32, count
    )
    return raw_offsets[values.offset :].astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets, including the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by `offsets`. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
