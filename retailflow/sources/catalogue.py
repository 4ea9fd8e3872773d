"""Read and write the product translation catalogue as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.functions.csv_text import CSV_OPTIONS

# Maps CSV headers to DataFrame column names.
SHEET_COLUMNS = {
    "Nom_Produit_Anglais": "product_name_en",
    "Catégorie_Anglais": "category_en",
    "Nom_Produit_Francais": "product_name_fr",
    "Catégorie_Francais": "category_fr",
}


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the four catalogue columns as strings.

    Columns are selected by name because the file is maintained manually and may contain others.
    """
    csv_df = spark.read.options(**CSV_OPTIONS).csv(path, header=True, multiLine=True)
    missing_columns = [name for name in SHEET_COLUMNS if name not in csv_df.columns]
    if missing_columns:
        raise ValueError(
            f"the catalogue {path} lacks the columns {', '.join(missing_columns)}"
        )
    return csv_df.select(*SHEET_COLUMNS).toDF(*SHEET_COLUMNS.values())


def write_catalogue(catalogue_df: DataFrame, path: str) -> None:
    """Write `catalogue_df` to a new path in the format expected by `read_catalogue`."""
    csv_df = catalogue_df.select(*SHEET_COLUMNS.values()).toDF(*SHEET_COLUMNS)
    csv_df.write.options(**CSV_OPTIONS).csv(path, header=True)
