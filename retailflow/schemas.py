"""Schemas and data types shared across layers."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from retailflow.settings import Dialect

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(10, 2)
LINE_AMOUNT = DecimalType(21, 2)
RATE = DecimalType(10, 6)
EUROS = DecimalType(18, 2)
EURO_TOTAL = DecimalType(28, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RECORD = schema(
    sale_id=LONG,
    sale_date=TEXT,
    product_name=TEXT,
    category=TEXT,
    unit_price=TEXT,
    quantity=TEXT,
)
LINEAGE = schema(ingested_at=TIMESTAMP_NTZ, source_file=TEXT, store_id=TEXT)
BUSINESS = schema(
    sale_id=LONG,
    sale_date=DATE,
    product_name=TEXT,
    category=TEXT,
    unit_price=PRICE,
    quantity=INT,
    line_amount=LINE_AMOUNT,
    currency=TEXT,
    store_name=TEXT,
    city=TEXT,
    country=TEXT,
)
SALE = schema(BUSINESS, LINEAGE)
REPORTED_SALE = schema(BUSINESS, store_id=TEXT)
FACT = schema(SALE, rate_eur=RATE, amount_eur=EUROS, year_month=TEXT)

# Sale keys can be null or duplicated, so every stored row also gets a surrogate key: the ID of
# the merge that inserted it and a row number within that merge. Silver and gold share this key.
ROW_ID = schema(added_in=INT, row_no=LONG)

# Untranslated source labels. Stored only on rows with no key to join back to the raw record,
# so that a catalogue revision can be applied to those rows too.
SOURCE_LABELS = schema(source_name=TEXT, source_category=TEXT)

# Partition columns. A row has the same partition values in silver and gold.
PARTITION_FIELDS = schema(year_month=TEXT, cell=TEXT)

STORED_SALE = schema(SALE, SOURCE_LABELS, ROW_ID, PARTITION_FIELDS)
STORED_UPDATE = schema(STORED_SALE, previous=SALE, removed=BooleanType(), merge_id=INT)
STORED_FACT = schema(
    SALE,
    ROW_ID,
    schema(rate_eur=RATE, amount_eur=EUROS, built_at=TimestampType()),
    PARTITION_FIELDS,
)


def raw_record_schema(dialect: Dialect) -> StructType:
    """Return the six-field raw record schema with the dialect's column names."""
    return schema(
        **{name: field.dataType for name, field in zip(dialect.columns, RECORD)}
    )
