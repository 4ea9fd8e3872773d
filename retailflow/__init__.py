"""Retail sales ETL on Spark: loads store files into one sales table, with euro KPIs and audits."""

from retailflow.plans.warehouse import Warehouse
from retailflow.settings import MergePolicy, Settings, Store, load_settings

__all__ = ["MergePolicy", "Settings", "Store", "Warehouse", "load_settings"]
