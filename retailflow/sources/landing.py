"""Read the stores' landing files as one row per physical line.

Spark's CSV reader assumes that all files in a scan share one header and does not expose line
numbers. Reading as text first lets each file be validated against its own header and each
rejected line be reported with its line number, while large files are still split across tasks.
"""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.joins import fits_broadcast
from retailflow.schemas import LONG, TEXT, schema
from retailflow.settings import Store
from retailflow.sources.files import FileSystemClient
from retailflow.sources.tables import (
    UNLIMITED_FILE_AGE,
    create_empty_df,
    create_small_df,
)

# `split_start` is the byte offset of the task's file split; `scan_no` increases by one for
# each line within that split.
SCANNED_LINES_SCHEMA = schema(
    store_id=TEXT, file_name=TEXT, split_start=LONG, line_text=TEXT, scan_no=LONG
)
CSV_GLOB = "*.[cC][sS][vV]"

# Spark ignores files whose names start with a dot or an underscore, and fails on colons.
_UNREADABLE_NAME = re.compile(r"^[._]|:")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_STAND_INS = "being_read_by_retailflow"
_STAND_IN_PREFIX = "file-"


class StoreFile(NamedTuple):
    """A delivered file. Size and mtime distinguish it from a later file with the same name."""

    store_id: str
    folder: str
    name: str
    size: int
    modified: int

    @property
    def path(self) -> str:
        """The full path of the file."""
        return f"{self.folder}/{self.name}"


def is_sales_file(name: str) -> bool:
    """Return whether a path relative to a store's folder is eligible for ingestion."""
    return "/" not in name and name.lower().endswith(".csv")


def list_sales_files(
    fs: FileSystemClient, root: str, stores: Iterable[Store]
) -> list[StoreFile]:
    """List the CSV files in each store's folder under `root`, non-recursively."""
    folders = {store.store_id: f"{root}/{store.folder}" for store in stores}
    for folder in folders.values():
        restore_file_names(fs, folder)
    return sorted(
        StoreFile(store_id, folder, *entry)
        for store_id, folder in folders.items()
        for entry in fs.list_files(folder)
        if is_sales_file(entry.name)
    )


def split_into_batches(
    backlog: Iterable[StoreFile], max_files: int, max_bytes: int
) -> Iterator[list[StoreFile]]:
    """Yield the sorted files in batches within both limits. An oversized file gets its own batch.

    When a sale's lines share a load time, the greatest file name breaks the tie. Batches are in
    name order, so merging them sequentially gives the same result as merging them all at once.
    """
    batch, batch_bytes = [], 0
    for file in sorted(backlog):
        if batch and (len(batch) >= max_files or batch_bytes + file.size > max_bytes):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(file)
        batch_bytes += file.size
    if batch:
        yield batch


def filter_unchanged_files(
    fs: FileSystemClient, listed_files: Collection[StoreFile]
) -> list[StoreFile]:
    """Return the listed files that still exist with the same path, size and modification time."""
    file_statuses = zip(
        listed_files, fs.describe_all([file.path for file in listed_files])
    )
    return [
        file
        for file, status in file_statuses
        if status == (file.name, file.size, file.modified)
    ]


@contextmanager
def scanning(
    spark: SparkSession, deliveries: Iterable[StoreFile], *streamed: DataFrame
) -> Iterator[DataFrame]:
    """Yield the lines of the given files and `streamed` micro-batches as SCANNED_LINES_SCHEMA rows.

    Files whose names Spark would ignore or misparse are renamed into a subfolder until the context
    exits. No data is copied. After a crash, `restore_file_names` reverts the renames.
    """
    fs = FileSystemClient(spark)
    paths_by_group = defaultdict(list)
    temp_paths = {}
    for file in deliveries:
        path = _readable_path(file)
        subfolder = file.name.removesuffix(posixpath.basename(file.name))
        if is_renamed := path != file.path:
            temp_paths[file.path] = path
        paths_by_group[file.store_id, subfolder, is_renamed].append(
            _GLOB_CHARACTER.sub(r"\\\g<0>", path)
        )
    try:
        fs.move_all(temp_paths)
        scan_dfs = list(streamed)
        for (store_id, subfolder, is_renamed), paths in paths_by_group.items():
            name_col = _file_name()
            if is_renamed:
                name_col = _percent_decode(
                    F.substr(name_col, F.lit(len(_STAND_IN_PREFIX) + 1))
                )
            name_col = F.concat(F.lit(subfolder), name_col)
            scan_dfs.append(
                _with_source_metadata(spark.read.text(paths), store_id, name_col)
            )
        lines_df = reduce(
            DataFrame.unionByName,
            scan_dfs or [create_empty_df(spark, SCANNED_LINES_SCHEMA)],
        )
        yield lines_df.withColumn("scan_no", F.monotonically_increasing_id())
    finally:
        for folder in set(map(posixpath.dirname, temp_paths)):
            restore_file_names(fs, folder)


def restore_file_names(fs: FileSystemClient, folder: str) -> None:
    """Revert the renames made by `scanning` in a folder, unless the original path is taken."""
    for temp_name in fs.list_names(f"{folder}/{_STAND_INS}"):
        original_path = f"{folder}/{unquote(temp_name.removeprefix(_STAND_IN_PREFIX))}"
        if temp_name.startswith(_STAND_IN_PREFIX) and not fs.exists(original_path):
            fs.move(f"{folder}/{_STAND_INS}/{temp_name}", original_path)


def stream_folders(
    spark: SparkSession, root: str, stores: Sequence[Store]
) -> DataFrame:
    """Stream the lines of CSV files arriving in the stores' folders, reading each path once.

    Every trigger produces a micro-batch, even an empty one, because Spark misses some files.
    """
    reader = spark.readStream.options(
        pathGlobFilter=CSV_GLOB, maxFileAge=UNLIMITED_FILE_AGE, ignoreMissingFiles=True
    )
    streams = [
        _with_source_metadata(
            reader.text(f"{root}/{store.folder}"), store.store_id, _file_name()
        )
        for store in stores
    ]
    heartbeat_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reduce(DataFrame.unionByName, streams).unionByName(
        heartbeat_reader.load().select(), allowMissingColumns=True
    )


def scan_batch(
    lines_df: DataFrame,
    new_files: Sequence[StoreFile],
    corrected_files: Sequence[StoreFile],
    by_name: bool,
) -> AbstractContextManager[DataFrame]:
    """Return a `scanning` context for a `stream_folders` micro-batch, filtered to `new_files`.

    A file stream does not detect modified files, so `corrected_files` are read directly by name.
    Set `by_name` to read all files that way when the micro-batch is unreliable.
    """
    spark = lines_df.sparkSession
    if by_name:
        return scanning(spark, [*new_files, *corrected_files])
    file_keys_df = build_file_listing_for_join(spark, new_files).select(
        "store_id", "file_name"
    )
    return scanning(
        spark,
        corrected_files,
        lines_df.join(file_keys_df, file_keys_df.columns, "left_semi"),
    )


def is_stream_unsafe_name(name: str) -> bool:
    """Return whether a file stream would mishandle this file name.

    A stream skips hidden files, fails on a colon, and reads the micro-batch's other files twice
    if a name contains a glob character.
    """
    return bool(_UNREADABLE_NAME.search(name) or _GLOB_CHARACTER.search(name))


def file_starts_with(fs: FileSystemClient, file: StoreFile, prefix: bytes) -> bool:
    """Return whether a file that is being scanned starts with the given byte prefix."""
    return fs.read_bytes(_readable_path(file), len(prefix)) == prefix


def build_file_listing(
    spark: SparkSession, deliveries: Collection[StoreFile]
) -> DataFrame:
    """Build a DataFrame with store_id, file_name, size and modified for each file."""
    rows = [(file.store_id, file.name, file.size, file.modified) for file in deliveries]
    return create_small_df(
        spark, rows, "store_id string, file_name string, size long, modified long"
    )


def build_file_listing_for_join(
    spark: SparkSession, deliveries: Collection[StoreFile]
) -> DataFrame:
    """Build a file listing with a join hint: broadcast if it is small, otherwise sort-merge."""
    listing_df = build_file_listing(spark, deliveries)
    can_broadcast = fits_broadcast(
        listing_df, len(deliveries), sum(len(file.name) for file in deliveries)
    )
    return listing_df.hint("broadcast" if can_broadcast else "merge")


def _readable_path(file: StoreFile) -> str:
    folder, name = posixpath.split(file.path)
    if not _UNREADABLE_NAME.search(name):
        return file.path
    return f"{folder}/{_STAND_INS}/{_STAND_IN_PREFIX}{name.replace('%', '%25').replace(':', '%3A')}"


def _with_source_metadata(
    text_df: DataFrame, store_id: str, file_name: Column
) -> DataFrame:
    return text_df.select(
        F.lit(store_id).alias("store_id"),
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def _file_name() -> Column:
    """Return the decoded source file name, which Spark reports URI-encoded."""
    return _percent_decode(F.col("_metadata.file_name"))


def _percent_decode(name_col: Column) -> Column:
    """Decode percent escapes, preserving literal plus signs.

    This runs for every line of a file, so names without an escape skip decoding.
    """
    decoded = F.url_decode(F.replace(name_col, F.lit("+"), F.lit("%2B")))
    return F.when(name_col.contains("%"), decoded).otherwise(name_col)
