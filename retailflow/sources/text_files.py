"""Write a DataFrame of lines back to text files under their original names."""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.runtime import run_concurrently, new_scratch_path
from retailflow.sources.files import FileSystemClient
from retailflow.sources.tables import create_small_df


def write_text_files(lines_df: DataFrame, root: str) -> list[str]:
    """Write (path, line_no, line_text) rows as files under `root` and return their paths.

    `root` must be on the same file system as the shared folder. Lines are range-partitioned evenly
    across tasks, so there are at most (files + tasks) part files, regardless of line numbering.
    Executors then concatenate the parts of any file that spans multiple partitions.
    """
    spark = lines_df.sparkSession
    fs = FileSystemClient(spark)
    staging_path = fs.qualified(new_scratch_path(spark, "pieces"))
    hashed_df = lines_df.withColumn("file", F.xxhash64("path"))
    writer = (
        hashed_df.repartitionByRange("file", "line_no")
        .sortWithinPartitions("file", "line_no")
        .select("file", F.coalesce("line_text", F.lit("")).alias("line_text"))
        .write.partitionBy("file")
    )
    path_hashes_df = hashed_df.select("path", "file").distinct()
    _, path_hashes = run_concurrently(
        spark, partial(writer.text, staging_path), path_hashes_df.collect
    )

    staged_files, concat_plans = {}, []
    for path, path_hash in sorted(path_hashes):
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} does not name a file inside {root}")
        folder = f"{staging_path}/file={path_hash}"
        part_paths = [
            f"{folder}/{name}"
            for name in sorted(fs.list_names(folder), key=_part_file_sort_key)
        ]
        staged_files[path] = (
            part_paths[0] if len(part_paths) == 1 else f"{folder}/whole"
        )
        if len(part_paths) > 1:
            concat_plans.append((staged_files[path], part_paths))
    if concat_plans:
        _join_pieces(spark, concat_plans)
    fs.move_all(
        {staged_file: f"{root}/{path}" for path, staged_file in staged_files.items()}
    )
    fs.remove_scratch(staging_path)
    return list(staged_files)


def _part_file_sort_key(part_name: str) -> tuple[int, str]:
    return int(part_name.split("-")[1]), part_name


def _join_pieces(spark: SparkSession, plans: list[tuple[str, list[str]]]) -> None:
    """Concatenate each list of part files, byte for byte, into one file on an executor."""

    def to_arrow_uri(uri: str) -> str:
        return re.sub("^s3a:", "s3:", uri.removeprefix("file:"))

    def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for plan in batch.to_pylist():
                fs, target_path = FileSystem.from_uri(to_arrow_uri(plan["whole"]))
                with fs.open_output_stream(target_path) as target:
                    for part_uri in plan["pieces"]:
                        _, part_path = FileSystem.from_uri(to_arrow_uri(part_uri))
                        with fs.open_input_stream(part_path) as source:
                            shutil.copyfileobj(source, target)
            yield batch

    plans_df = create_small_df(spark, plans, "whole string, pieces array<string>")
    plans_df.mapInArrow(concat_parts, plans_df.schema).write.format("noop").mode(
        "append"
    ).save()
