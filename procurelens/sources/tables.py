"""Access to the landed Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROCUREMENT_TABLES = (
    "po_lines",
    "buyer_comments",
    "quality_notes",
    "supplier_owners",
    "pep_programs",
)
CATALOG_TABLES = (
    "title",
    "brand",
    "material",
    "color",
    "clothes",
    "clothes_attributes",
    "price_listing",
)


def table_path(root: str, name: str) -> str:
    """Path of a landed table: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazily opens ``<root>/<name>.parquet`` for each landed table.

    Reads are plain Parquet scans, so column pruning and filter pushdown reach
    the files for every query built on them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
