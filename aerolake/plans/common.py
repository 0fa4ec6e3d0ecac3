"""Helpers shared by the jobs: input access and the per-input warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.session import source_tag, warehouse_root
from aerolake.sources.tables import read_input
from aerolake.sources.warehouse import Warehouse


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse that holds the tables built from ``source_dir``."""
    return Warehouse(spark, f"{warehouse_root(spark)}/{source_tag(source_dir)}")


class Inputs:
    """Lazy access to the raw tables of one input folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_input(self.spark, self.source_dir, name)
