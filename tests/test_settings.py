import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from retailflow import MergePolicy, Settings, load_settings
from retailflow.settings import DEFAULT_STORES, UNDATED_SALE_KEY

FOLDERS = {
    "landing_root": "/data/retail/landing",
    "archive_root": "/data/retail/archive",
    "catalogue_path": "/data/retail/catalogue.csv",
    "warehouse_root": "/data/retail/warehouse",
}


def test_example_config_matches_defaults():
    example_path = Path(__file__).parents[1] / "examples" / "settings.toml"
    assert load_settings(example_path) == Settings(**FOLDERS)


@pytest.mark.parametrize("suffix", [".json", ".yaml"])
def test_loads_rates_and_merge_keys_from_file(tmp_path, suffix):
    if suffix == ".yaml":
        pytest.importorskip("yaml")
    config = {
        **FOLDERS,
        "rates": {"JPY": 0.0062},
        "merge": {"keys": ["store_name", "sale_id"]},
    }
    path = (tmp_path / "settings").with_suffix(suffix)
    path.write_text(json.dumps(config))
    settings = load_settings(path)
    assert settings.rates == {"JPY": Decimal("0.0062")}
    assert settings.merge.keys == UNDATED_SALE_KEY


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        ({"gold_namespace": "gold; DROP"}, "letters, digits and underscores"),
        ({"stores": ()}, "at least one store"),
        ({"stores": DEFAULT_STORES[:1] * 2}, "same store_id"),
        ({"rates": {"USD": 0}}, "must be positive"),
        ({"rates": {"USD": 0.1234567}}, "fit decimal"),
    ],
)
def test_rejects_invalid_settings(mistake, message):
    with pytest.raises(ValueError, match=message):
        Settings(**FOLDERS, **mistake)


def test_merge_keys_must_identify_a_sale():
    with pytest.raises(ValueError, match="merge keys"):
        MergePolicy(keys=("sale_id",))


def test_generation_shares_inputs_but_uses_separate_tables():
    settings = Settings(**FOLDERS)
    assert settings.generation("v2") == replace(
        settings,
        warehouse_root="/data/retail/warehouse_v2",
        bronze_namespace="retail_bronze_v2",
        silver_namespace="retail_silver_v2",
        gold_namespace="retail_gold_v2",
    )
