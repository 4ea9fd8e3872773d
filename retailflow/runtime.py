"""Spark session helpers for shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from retailflow.sources.files import FileSystemClient

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_THREADS = 8
COMPRESSION = "zstd"

# A sale row takes about 10 bytes on disk, 60 in a shuffle and 400 in a sort. With Spark's defaults,
# a task would sort ten million rows and spill. The key alone takes 6 bytes in a shuffle and 120 in
# a count aggregation.
SORT_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 512 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}
SORTABLE_ROWS = 1_000_000
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# One open writer per partition avoids a sort on write. Past this limit, Spark sorts the rest.
MAX_OPEN_FILES = 24
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Keep row groups small: each open writer buffers one in memory, and scans cannot split them.
PARQUET_OPTIONS = {"compression": COMPRESSION, "parquet.block.size": str(8 << 20)}

_ScratchPaths = list[tuple[SparkSession, str]]
_to_release: ContextVar[_ScratchPaths | None] = ContextVar("to_release", default=None)

_sizes_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_saved_size_settings: dict[SparkSession, dict[str, str | None]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. Must be configured outside local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="retailflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}_{uuid.uuid4().hex[:16]}"


def repartition_for_parallelism(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the shuffle partition count before work that is expensive for its size."""
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(num_partitions, *keys)


def durable(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared folder so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if (paths := _to_release.get()) is not None:
        paths.append(
            (
                frame.sparkSession,
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
            )
        )
    return checkpointed_df


def durable_columns(frame: DataFrame) -> DataFrame:
    """Like `durable`, but use Parquet so large, wide data gets compression and column pruning."""
    spark = frame.sparkSession
    folder = new_scratch_path(spark, "columns")
    if (paths := _to_release.get()) is not None:
        paths.append((spark, folder))
    frame.write.options(**PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def releasing_scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the checkpoints created within the block or decorated function.

    Yields a variant of `durable` for results that must outlive the block.
    """
    paths: _ScratchPaths = []
    outer_context = copy_context()
    token = _to_release.set(paths)
    try:
        yield partial(outer_context.run, durable)
    finally:
        _to_release.reset(token)
        for spark, folder in paths:
            FileSystemClient(spark).remove_scratch(folder)


@contextmanager
def sortable_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily cap the session's partition sizes so each task can sort in memory.

    AQE does not split aggregation or window partitions, so the initial shuffle partition count is
    sized for `rows`. Concurrent file writers avoid an extra sort in partitioned writes.

    Sizes already below the cap are kept. Overrides are reverted when the last active context exits.
    """
    with _sizes_lock:
        if not _active_context_counts[spark]:
            sizes = {name: spark.conf.get(name) for name in SORT_SIZE_SETTINGS}
            _saved_size_settings[spark] = {
                name: size
                for name, size in sizes.items()
                if _parse_byte_size(size) > SORT_SIZE_SETTINGS[name]
            }
            for name in _saved_size_settings[spark]:
                spark.conf.set(name, SORT_SIZE_SETTINGS[name])
            if not int(spark.conf.get(OPEN_FILES_SETTING)):
                _saved_size_settings[spark][OPEN_FILES_SETTING] = None
                spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
        initial_partitions = spark.conf.get(PARTITIONS_SETTING, None)
        min_partitions = rows // SORTABLE_ROWS
        if min_partitions > int(
            initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            _saved_size_settings[spark].setdefault(
                PARTITIONS_SETTING, initial_partitions
            )
            spark.conf.set(PARTITIONS_SETTING, min_partitions)
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _sizes_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for name, saved_value in _saved_size_settings.pop(spark).items():
                    if saved_value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, saved_value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` until the context exits. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, wait for all, and return their results in order."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
