"""Lazy access to the raw sales tables.

Reports take a ``tables`` argument that is either a folder holding one
Parquet dataset per table (``<folder>/<name>.parquet``) or a mapping from
table name to ``DataFrame``.  Reading is lazy: a report only scans the
tables and columns it uses, and Catalyst pushes its filters into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


class SalesTables(Mapping):
    """Name -> DataFrame view of the raw tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


def as_tables(spark: SparkSession, tables: str | Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """Accept a folder path or a ready mapping of DataFrames."""
    if isinstance(tables, str):
        return SalesTables(spark, tables)
    return tables
