"""Input DataFrames built from an export and shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators.catalogue import translate, build_translation_lookup
from retailflow.operators.harmonise import harmonise, union_feeds
from retailflow.operators.kpis import to_fact
from retailflow.settings import DEFAULT_RATES
from retailflow.sources.export import ExportReader


def raw_rows(spark: SparkSession, export_folder: str) -> DataFrame:
    """Union the raw, unparsed rows of all feeds."""
    return union_feeds(ExportReader(spark, export_folder).feeds())


def typed_lines(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return all feed rows parsed into typed columns."""
    return harmonise(raw_rows(spark, export_folder))


def translated_lines(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return all typed feed rows with translated labels."""
    lookup = build_translation_lookup(ExportReader(spark, export_folder).catalogue())
    return translate(typed_lines(spark, export_folder), lookup)


def priced_lines(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return all typed feed rows with amounts converted to euros."""
    return to_fact(typed_lines(spark, export_folder), DEFAULT_RATES)


def booked_fact(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the booked sales with amounts converted to euros."""
    return to_fact(ExportReader(spark, export_folder).sales(), DEFAULT_RATES)
