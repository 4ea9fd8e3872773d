"""Views that expose the tables under the French names used by head office reports."""

from __future__ import annotations

from collections.abc import Mapping

from retailflow.plans.warehouse import Warehouse
from retailflow.sources.tables import Table

# Map table column names to the aliases used in reports.
LINEAGE_NAMES = {
    "ingested_at": "_ingestion_timestamp",
    "source_file": "_source_file",
    "store_id": "_boutique_id",
}
SALE_NAMES = {
    "sale_id": "ID_Vente",
    "sale_date": "Date_Vente",
    "product_name": "Nom_Produit",
    "category": "Catégorie",
    "unit_price": "Prix_Unitaire",
    "quantity": "Quantité",
    "line_amount": "Montant_Total",
    "currency": "Devise",
    "store_name": "Nom_Boutique",
    "city": "Ville",
    "country": "Pays",
    **LINEAGE_NAMES,
}
FACT_NAMES = {
    **SALE_NAMES,
    "rate_eur": "Taux_EUR",
    "amount_eur": "Montant_EUR",
    "year_month": "Annee_Mois",
    "built_at": "_gold_ingestion_timestamp",
}


def create_views(warehouse: Warehouse) -> list[str]:
    """Create or replace each view in its source table's namespace and return the view names."""

    def build_aliases(*columns: str, **measure_aliases: str) -> dict[str, str]:
        return {column: FACT_NAMES[column] for column in columns} | measure_aliases

    views = {
        "ventes_unifiees": (warehouse.sales.rows, SALE_NAMES),
        "ventes_gold_fact": (warehouse.fact, FACT_NAMES),
        "kpi_ca_global_mensuel": (
            warehouse.revenue_monthly,
            build_aliases("year_month", revenue_eur="CA_EUR"),
        ),
        "kpi_ca_boutique_mensuel": (
            warehouse.revenue_store_monthly,
            build_aliases("year_month", "store_name", revenue_eur="CA_EUR"),
        ),
        "kpi_top_produits_quantite": (
            warehouse.products_by_quantity,
            build_aliases("product_name", total_quantity="Quantite_Totale"),
        ),
        "kpi_top_produits_ca": (
            warehouse.products_by_revenue,
            build_aliases("product_name", revenue_eur="CA_Total_EUR"),
        ),
    }
    for store, table in warehouse.raw.items():
        header_aliases = dict(zip(store.dialect.columns, store.dialect.header))
        views[f"ventes_bronze_boutique_{store.store_id}"] = (
            table,
            header_aliases | LINEAGE_NAMES,
        )
    return [_create_view(name, *definition) for name, definition in views.items()]


def _create_view(name: str, table: Table, aliases: Mapping[str, str]) -> str:
    table.create()
    view = f"{table.namespace}.{name}"
    select_list = ", ".join(
        f"{column} AS `{alias}`" for column, alias in aliases.items()
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM {table.name}"
    )
    return view
