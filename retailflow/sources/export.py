"""Read an export folder, which holds one Parquet table per pipeline stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retailflow.functions.money import line_amount
from retailflow.schemas import (
    TIMESTAMP_NTZ,
    LONG,
    SALE,
    TEXT,
    raw_record_schema,
    schema,
)
from retailflow.settings import DEFAULT_STORES, Store
from retailflow.sources.catalogue import SHEET_COLUMNS
from retailflow.sources.files import FileSystemClient
from retailflow.sources.tables import create_empty_df

FILE_LINES_SCHEMA = schema(
    file_name=TEXT, area=TEXT, store_id=TEXT, line_no=LONG, line_text=TEXT
)
BOOKED_SALES_SCHEMA = StructType(
    [field for field in SALE if field.name != "line_amount"]
)
CATALOGUE_SCHEMA = schema(
    nom_produit_anglais=TEXT,
    categorie_anglais=TEXT,
    nom_produit_francais=TEXT,
    categorie_francais=TEXT,
)


def feed_schema(store: Store) -> StructType:
    """Return the schema of a store's exported raw table."""
    return schema(
        raw_record_schema(store.dialect), ingested_at=TIMESTAMP_NTZ, source_file=TEXT
    )


class ExportReader:
    """Read-only access to the tables in an export folder."""

    def __init__(
        self, spark: SparkSession, folder: str, stores: Sequence[Store] = DEFAULT_STORES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.stores = stores

    def file_lines(self) -> DataFrame:
        """Return one row per physical line of each file in the landing and archive folders."""
        return self._read("landing_lines", FILE_LINES_SCHEMA)

    def landed_lines(self) -> DataFrame:
        """Return the lines of landing files awaiting ingestion."""
        return self.file_lines().where("area = 'landing'")

    def feeds(self) -> dict[Store, DataFrame]:
        """Return each store's raw table, or an empty DataFrame if it is missing."""
        existing_names = FileSystemClient(self.spark).list_names(str(self.folder))
        return {
            store: (
                self._read(store.raw_table, feed_schema(store))
                if f"{store.raw_table}.parquet" in existing_names
                else create_empty_df(self.spark, feed_schema(store))
            )
            for store in self.stores
        }

    def sales(self) -> DataFrame:
        """Return historical unified sales, deriving `line_amount` since the export omits it."""
        booked_df = self._read("booked_sales", BOOKED_SALES_SCHEMA)
        return booked_df.withColumn("line_amount", line_amount()).select(*SALE.names)

    def catalogue(self) -> DataFrame:
        """Return the current translation catalogue."""
        return self._read("product_catalogue", CATALOGUE_SCHEMA).toDF(
            *SHEET_COLUMNS.values()
        )

    def revised_catalogue(self) -> DataFrame:
        """Return the next revision of the translation catalogue."""
        return self._read("catalogue_revision", CATALOGUE_SCHEMA).toDF(
            *SHEET_COLUMNS.values()
        )

    def _read(self, table_name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
