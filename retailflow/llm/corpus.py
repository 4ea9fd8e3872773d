"""Read a corpus directory containing the documents, labels, benchmark and pages Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a full corpus table from any file system supported by Spark."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")
