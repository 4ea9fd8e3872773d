"""An isolated deployment in a test's temporary folder. All test sales are synthetic."""

import os
import uuid
from dataclasses import replace
from pathlib import Path

from retailflow import Settings, Warehouse

CATALOGUE_HEADER = (
    "Nom_Produit_Anglais,Catégorie_Anglais,Nom_Produit_Francais,Catégorie_Francais"
)


class Deployment:
    def __init__(self, spark, folder):
        namespace_prefix = f"test_{uuid.uuid4().hex[:12]}"
        self.spark = spark
        self.folder = Path(folder)
        self.settings = Settings(
            landing_root=f"{folder}/landing",
            archive_root=f"{folder}/archive",
            catalogue_path=f"{folder}/catalogue.csv",
            warehouse_root=f"{folder}/warehouse",
            bronze_namespace=f"{namespace_prefix}_bronze",
            silver_namespace=f"{namespace_prefix}_silver",
            gold_namespace=f"{namespace_prefix}_gold",
        )
        self.write_catalogue("Bag,Bags,Sac,Sacs")

    def change(self, **settings):
        self.settings = replace(self.settings, **settings)

    def start(self):
        """Return a new Warehouse with no in-memory state, simulating a restart."""
        return Warehouse(self.spark, self.settings)

    def write(self, path, text):
        target = self.folder / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode())

    def write_catalogue(self, *entries):
        self.write("catalogue.csv", "\n".join([CATALOGUE_HEADER, *entries]))

    def land(self, store_id, file_name, *records, modified=None):
        """Write a landing file with the store's header and an optional modification time."""
        store = self.settings.store(store_id)
        lines = [",".join(store.dialect.header), *records]
        self.write(f"landing/{store.folder}/{file_name}", "\n".join(lines) + "\n")
        if modified:
            os.utime(
                self.folder / "landing" / store.folder / file_name, (modified, modified)
            )

    def files(self, subfolder, pattern="*"):
        root = self.folder / subfolder
        return {
            str(path.relative_to(root))
            for path in root.rglob(pattern)
            if path.is_file()
        }
