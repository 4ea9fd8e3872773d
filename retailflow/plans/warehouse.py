"""The tables and journals of a deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from retailflow import schemas
from retailflow.plans.tracked import ChangeTrackedTable
from retailflow.schemas import (
    DATE,
    EURO_TOTAL,
    TIMESTAMP_NTZ,
    INT,
    LINEAGE,
    LONG,
    RECORD,
    TEXT,
    schema,
)
from retailflow.settings import Settings, Store
from retailflow.sources.cells import CELL, CellTable
from retailflow.sources.files import FileSystemClient
from retailflow.sources.journal import Journal
from retailflow.sources.tables import Table

_FILE_KEY_SCHEMA = schema(store_id=TEXT, file_name=TEXT)
_FILE_LOG_SCHEMA = schema(
    schema(_FILE_KEY_SCHEMA, size=LONG, modified=LONG),
    status=TEXT,
    missing_columns=TEXT,
    record_count=LONG,
    ingested_at=TIMESTAMP_NTZ,
)
_WITHDRAWN_SCHEMA = schema(RECORD, LINEAGE, load_id=INT, withdrawal_id=INT)
_REJECTED_LINE_SCHEMA = schema(
    _FILE_KEY_SCHEMA, line_no=LONG, reason=TEXT, line_text=TEXT
)
_QUARANTINED_ROW_SCHEMA = schema(
    schema(store_id=TEXT, source_file=TEXT),
    RECORD,
    ingested_at=TIMESTAMP_NTZ,
    reasons=TEXT,
)
_CHANGE_SCHEMA = schema(schema(change_type=TEXT), schemas.REPORTED_SALE, merge_id=INT)
_TOTALS_SCHEMA = schema(
    line_count=LONG,
    quantity_sum=LONG,
    quantity_count=LONG,
    revenue_sum=EURO_TOTAL,
    revenue_count=LONG,
)
_BATCH_PRODUCT_TOTALS_SCHEMA = schema(_TOTALS_SCHEMA, product_name=TEXT, batch_id=INT)
_LEADERBOARD_SCHEMA = schema(
    ranked_by=TEXT,
    rank_no=INT,
    product_name=TEXT,
    revenue_eur=EURO_TOTAL,
    total_quantity=LONG,
)
_REVENUE_WINDOW_SCHEMA = schema(
    window_start=DATE,
    window_end=DATE,
    store_name=TEXT,
    category=TEXT,
    line_count=LONG,
    revenue_eur=EURO_TOTAL,
)
_LOAD_QUALITY_SCHEMA = schema(
    store_id=TEXT,
    load_date=DATE,
    line_count=LONG,
    keyless_lines=LONG,
    unvalued_lines=LONG,
    unmatched_lines=LONG,
    late_lines=LONG,
)


class Warehouse:
    """Handles to every table.

    Tables are stored under the configured root, unless a rebuild at another root has been promoted.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.files = FileSystemClient(spark)
        configured_root = self.files.qualified(settings.warehouse_root)
        self.handovers = Journal(self.files, f"{configured_root}/journals/handovers")
        roots = [
            configured_root,
            *(entry.details["root"] for entry in self.handovers.after(0)),
        ]
        *self._former_roots, self.root = roots
        self._tables: list[Table] = []

        self.load_journal = self._journal("loads")
        self.raw = {
            store: self._by_load(
                store.raw_table, schemas.raw_record_schema(store.dialect), LINEAGE
            )
            for store in settings.stores
        }
        self.file_log = self._by_load("file_log", _FILE_LOG_SCHEMA)
        self.rejected_lines = self._by_load("rejected_lines", _REJECTED_LINE_SCHEMA)
        self.recovered_records = self._table(
            "bronze", "recovered_records", schema(RECORD, LINEAGE)
        )
        self.withdrawal_journal = self._journal("withdrawals")
        self.withdrawn_rows = self._table(
            "bronze", "withdrawn_rows", _WITHDRAWN_SCHEMA, "withdrawal_id"
        )

        self.sales = self._tracked("silver", "unified_sales")
        self.change_feed = self._table(
            "silver", "sales_change_feed", _CHANGE_SCHEMA, "merge_id"
        )
        self.screening_journal = self._journal("screenings")
        self.quarantined_rows = self._table(
            "silver", "quarantined_rows", _QUARANTINED_ROW_SCHEMA
        )
        self.accepted_rows = self._table("silver", "accepted_rows", schemas.SALE)

        self.gold_journal = self._journal("gold")
        self.fact = self._table(
            "gold", "sales_fact", schemas.STORED_FACT, *CELL, kind=CellTable
        )
        self.product_tallies = self._gold(
            "product_tallies", _TOTALS_SCHEMA, product_name=TEXT
        )
        self.revenue_monthly = self._gold(
            "kpi_revenue_monthly", year_month=TEXT, revenue_eur=EURO_TOTAL
        )
        self.revenue_store_monthly = self._gold_by_month(
            "kpi_revenue_store_monthly", store_name=TEXT, revenue_eur=EURO_TOTAL
        )
        self.products_by_quantity = self._gold(
            "kpi_products_by_quantity",
            product_name=TEXT,
            total_quantity=LONG,
            rank_no=LONG,
        )
        self.products_by_revenue = self._gold(
            "kpi_products_by_revenue",
            product_name=TEXT,
            revenue_eur=EURO_TOTAL,
            rank_no=LONG,
        )

        self.live_sales = self._tracked("gold", "live_sales")
        self.live_store_monthly = self._gold_by_month(
            "live_store_monthly",
            store_name=TEXT,
            line_count=LONG,
            revenue_eur=EURO_TOTAL,
        )
        self.live_store_tallies = self._gold(
            "live_store_tallies",
            _TOTALS_SCHEMA,
            year_month=TEXT,
            store_name=TEXT,
            merge_id=INT,
        )
        self.live_product_tallies = self._table(
            "gold", "live_product_tallies", _BATCH_PRODUCT_TOTALS_SCHEMA, "batch_id"
        )
        self.live_top_products = self._gold("live_top_products", _LEADERBOARD_SCHEMA)
        self.live_revenue_windows = self._gold(
            "live_revenue_windows", _REVENUE_WINDOW_SCHEMA
        )
        self.live_load_quality = self._gold("live_load_quality", _LOAD_QUALITY_SCHEMA)

    def register(self) -> None:
        """Register all existing tables for SQL access, even without a persistent metastore."""
        for table in self._tables:
            if table.exists():
                table.create()

    def hand_over(self, replacement: Warehouse) -> None:
        """Repoint this warehouse's table names to the tables of `replacement` for readers and jobs.

        The old files are left in place. Existing handles must not be used after the cutover.
        """
        self.handovers.finish(self.handovers.begin(root=replacement.root))
        promoted = Warehouse(self.spark, self.settings)
        for old, staged, new in zip(
            self._tables, replacement._tables, promoted._tables, strict=True
        ):
            if staged.exists():
                staged.unregister()
            if old.exists() or staged.exists():
                new.create()

    def feeds(self) -> dict[Store, DataFrame]:
        """Read each store's raw table. A missing table is treated as empty."""
        return {store: table.read() for store, table in self.raw.items()}

    def stream_folder(self, name: str) -> str:
        """Return the directory for a streaming job's offsets and state, alongside its tables."""
        return f"{self.root}/streams/{name}"

    def _table[T: Table](
        self,
        layer: str,
        name: str,
        table_schema: StructType,
        *partition_by: str,
        kind: type[T] = Table,
    ) -> T:
        namespace = getattr(self.settings, f"{layer}_namespace")
        location, *old_locations = (
            f"{root}/{layer}/{name}" for root in [self.root, *self._former_roots]
        )
        table = kind(
            self.spark,
            self.files,
            f"{namespace}.{name}",
            location,
            table_schema,
            partition_by,
            tuple(old_locations),
        )
        self._tables.append(table)
        return table

    def _by_load(self, name: str, *base_schemas: StructType) -> Table:
        return self._table(
            "bronze", name, schema(*base_schemas, load_id=INT), "load_id"
        )

    def _gold(self, name: str, *base_schemas: StructType, **columns: DataType) -> Table:
        return self._table("gold", name, schema(*base_schemas, **columns))

    def _gold_by_month(self, name: str, **columns: DataType) -> Table:
        return self._table(
            "gold", name, schema(**columns, year_month=TEXT), "year_month"
        )

    def _tracked(self, layer: str, name: str) -> ChangeTrackedTable:
        return ChangeTrackedTable(
            rows=self._table(layer, name, schemas.STORED_SALE, *CELL, kind=CellTable),
            updates=self._table(
                layer, f"{name}_updates", schemas.STORED_UPDATE, "merge_id"
            ),
            journal=self._journal(name),
            rows_per_cell=self.settings.rows_per_cell,
        )

    def _journal(self, name: str) -> Journal:
        return Journal(self.files, f"{self.root}/journals/{name}")
