"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import configure
from fleetlens.sources.tables import read_table


class Tables:
    """Lazy access to the stored tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
