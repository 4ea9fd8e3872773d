"""Deployment configuration: stores, paths, namespaces, exchange rates and merge policy."""

from __future__ import annotations

import json
import re
import string
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from decimal import Decimal
from pathlib import Path
from typing import Any

Rates = Mapping[str, Decimal]


def _validate_identifier(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(f"{name!r} must consist of letters, digits and underscores")


@dataclass(frozen=True)
class Dialect:
    """A point-of-sale (POS) system's CSV header and raw column names for the six sale fields."""

    header: tuple[str, ...]
    columns: tuple[str, ...]
    needs_translation: bool


# CSV headers exported by the POS systems, and the corresponding raw table columns.
ENGLISH = Dialect(
    header=(
        "ID_Sale",
        "Sale_Date",
        "Product_Name",
        "Category",
        "Unit_Price",
        "Quantity",
    ),
    columns=(
        "id_sale",
        "sale_date",
        "product_name",
        "category",
        "unit_price",
        "quantity",
    ),
    needs_translation=True,
)
FRENCH = Dialect(
    header=(
        "ID_Vente",
        "Date_Vente",
        "Nom_Produit",
        "Catégorie",
        "Prix_Unitaire",
        "Quantité",
    ),
    columns=(
        "id_vente",
        "date_vente",
        "nom_produit",
        "categorie",
        "prix_unitaire",
        "quantite",
    ),
    needs_translation=False,
)
DIALECTS = {"english": ENGLISH, "french": FRENCH}


@dataclass(frozen=True)
class LocaleFormat:
    """A store's locale-specific formats. Used only to repair non-standard values.

    date_format: a pattern containing yyyy, MM and dd with any separators.
    quantity_digits: the ten digits from zero to nine.
    """

    date_format: str = "yyyy-MM-dd"
    price_prefix: str = ""
    price_suffix: str = ""
    decimal_mark: str = "."
    quantity_digits: str = string.digits

    def __post_init__(self) -> None:
        if any(self.date_format.count(token) != 1 for token in ("yyyy", "MM", "dd")):
            raise ValueError(
                f"a date format needs yyyy, MM and dd once each: {self.date_format!r}"
            )
        if len(set(self.quantity_digits)) != 10:
            raise ValueError(
                f"ten different digits are needed: {self.quantity_digits!r}"
            )


@dataclass(frozen=True)
class Store:
    """A store that sends sales files. Default folder and raw table names derive from its ID."""

    store_id: str
    name: str
    city: str
    country: str
    currency: str
    dialect: Dialect
    folder: str = ""
    raw_table: str = ""
    notation: LocaleFormat = LocaleFormat()

    def __post_init__(self) -> None:
        object.__setattr__(self, "folder", self.folder or self.store_id)
        object.__setattr__(self, "raw_table", self.raw_table or f"feed_{self.store_id}")
        _validate_identifier(self.store_id)
        _validate_identifier(self.raw_table)


# Locale formats of the default stores.
US = LocaleFormat("MM/dd/yyyy", price_prefix="$")
FRANCE = LocaleFormat("dd/MM/yyyy", decimal_mark=",")
JAPAN = LocaleFormat(
    "yyyy年MM月dd日", price_suffix="円", quantity_digits="０１２３４５６７８９"
)

# Default stores and exchange rates (EUR per unit of each currency).
DEFAULT_STORES = (
    Store(
        "new_york", "Boutique New York", "New York", "USA", "USD", ENGLISH, notation=US
    ),
    Store("paris", "Boutique Paris", "Paris", "France", "EUR", FRENCH, notation=FRANCE),
    Store("tokyo", "Boutique Tokyo", "Tokyo", "Japon", "JPY", ENGLISH, notation=JAPAN),
)
DEFAULT_RATES: Rates = {
    "EUR": Decimal("1"),
    "USD": Decimal("0.93"),
    "JPY": Decimal("0.006"),
}

# sale_id comes first because sorts and joins compare the leading column fastest.
SALE_KEY = ("sale_id", "sale_date", "store_name")
UNDATED_SALE_KEY = ("sale_id", "store_name")


@dataclass(frozen=True)
class MergePolicy:
    """Rules for upserting incoming rows into the sales table.

    keys: the merge key columns. Without sale_date, a date correction updates the existing sale.
    skip_known_keyless: skip a row with a null key column if an equal row already exists.
    newer_only: update only if the incoming row takes precedence, to handle out-of-order input.
    """

    keys: tuple[str, ...] = SALE_KEY
    skip_known_keyless: bool = False
    newer_only: bool = False

    def __post_init__(self) -> None:
        if set(self.keys) not in (set(SALE_KEY), set(UNDATED_SALE_KEY)):
            raise ValueError(
                f"merge keys must be {SALE_KEY} or {UNDATED_SALE_KEY}: {self.keys}"
            )
        object.__setattr__(
            self, "keys", tuple(key for key in SALE_KEY if key in self.keys)
        )

    @property
    def matches_undated(self) -> bool:
        """Whether incoming rows with a null date are matched against existing rows."""
        return self.skip_known_keyless or "sale_date" not in self.keys


@dataclass(frozen=True)
class Settings:
    """Settings for one deployment. Locations may be any path or URI that Spark can access.

    max_load_files, max_load_bytes: batch size limits for ingesting a backlog of files.
    rows_per_cell: maximum rows per partition, which bounds how much one correction rewrites.
    publish_changes: also write each merge's changes to the change feed read by streaming KPIs.
    """

    landing_root: str
    archive_root: str
    catalogue_path: str
    warehouse_root: str
    bronze_namespace: str = "retail_bronze"
    silver_namespace: str = "retail_silver"
    gold_namespace: str = "retail_gold"
    stores: tuple[Store, ...] = DEFAULT_STORES
    rates: Rates = field(default_factory=lambda: DEFAULT_RATES)
    merge: MergePolicy = MergePolicy()
    max_load_files: int = 20_000
    max_load_bytes: int = 512 * 1024**3
    rows_per_cell: int = 1_000_000
    publish_changes: bool = False

    def __post_init__(self) -> None:
        for namespace in (
            self.bronze_namespace,
            self.silver_namespace,
            self.gold_namespace,
        ):
            _validate_identifier(namespace)
        if min(self.max_load_files, self.max_load_bytes, self.rows_per_cell) < 1:
            raise ValueError("the sizes of loads and cells must be positive")
        if not self.stores:
            raise ValueError("at least one store must be configured")
        for attribute in ("store_id", "name", "folder", "raw_table"):
            if len({getattr(store, attribute) for store in self.stores}) < len(
                self.stores
            ):
                raise ValueError(f"two stores have the same {attribute}")
        rates = {
            currency: _parse_rate(currency, rate)
            for currency, rate in self.rates.items()
        }
        object.__setattr__(self, "rates", rates)

    def store(self, store_id: str) -> Store:
        """Return the configured store with the given ID."""
        for store in self.stores:
            if store.store_id == store_id:
                return store
        raise ValueError(f"no store {store_id!r} is configured")

    def generation(self, suffix: str) -> Settings:
        """Return replay settings with `suffix` appended to the warehouse root and namespaces."""
        return replace(
            self,
            warehouse_root=f"{self.warehouse_root.rstrip('/')}_{suffix}",
            bronze_namespace=f"{self.bronze_namespace}_{suffix}",
            silver_namespace=f"{self.silver_namespace}_{suffix}",
            gold_namespace=f"{self.gold_namespace}_{suffix}",
        )


def _parse_rate(currency: str, value: Any) -> Decimal:
    rate = Decimal(str(value))
    if not 0 < rate < 10_000 or rate != round(rate, 6):
        raise ValueError(
            f"the rate of {currency} must be positive and fit decimal(10,6): {value}"
        )
    return round(rate, 6)


def load_settings(path: str | Path) -> Settings:
    """Read settings from a TOML, JSON or YAML file. YAML requires the PyYAML package."""
    path = Path(path)
    config = _parse_settings(path.read_text(encoding="utf-8"), path.suffix.lower())
    if "stores" in config:
        config["stores"] = tuple(_build_store(**entry) for entry in config["stores"])
    if "merge" in config:
        config["merge"] = MergePolicy(**config["merge"])
    return Settings(**config)


def _build_store(
    dialect: str, notation: Mapping[str, str] | None = None, **attributes: str
) -> Store:
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {sorted(DIALECTS)}: {dialect!r}")
    return Store(
        dialect=DIALECTS[dialect], notation=LocaleFormat(**notation or {}), **attributes
    )


def _parse_settings(text: str, suffix: str) -> dict[str, Any]:
    if suffix == ".toml":
        return tomllib.loads(text)
    if suffix == ".json":
        return json.loads(text)
    if suffix in (".yaml", ".yml"):
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                "YAML settings need PyYAML; TOML and JSON need nothing"
            ) from error
        return yaml.safe_load(text)
    raise ValueError(f"settings must be a .toml, .json or .yaml file, not {suffix!r}")
