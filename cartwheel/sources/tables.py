"""Access to the stored Parquet tables of a dataset folder.

Each table lives at ``<base>/<name>.parquet``.  Reads are lazy: Catalyst prunes
columns and pushes filters into the Parquet scan of whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table of the dataset folder ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy handle on a dataset folder: ``Tables(spark, base).retail_orders``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def register_views(spark: SparkSession, base: str, names: list[str]) -> list[str]:
    """Register tables of ``base`` as temporary views under their own names,
    so they can be queried with ``spark.sql`` (names resolve case-insensitively)."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
    return names
