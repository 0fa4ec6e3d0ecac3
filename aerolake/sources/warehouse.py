"""Layered Parquet storage: bronze, silver and gold folders under one root."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Warehouse:
    """Tables stored as versions in ``<root>/<layer>/<table>``, the newest complete one being current.

    Every write replaces the table by a new version folder and touches no earlier
    one, so jobs that run together never take files away from each other and a reader
    keeps the version that it began with. How long old versions stay is left to the
    storage's retention rules.
    """

    spark: SparkSession
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def write(self, df: DataFrame, layer: str, table: str, sources: DataFrame | None = None) -> str:
        """Write a new version and return its folder.

        ``sources`` tells what went into the version. It is stored inside the version's
        folder before the rows, so a complete version always has it; scans of the rows skip it.
        """
        path = f"{self.path(layer, table)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if sources is not None:
            sources.write.parquet(self.sources_path(path))
        df.write.mode("append").parquet(path)
        return path

    @staticmethod
    def sources_path(version: str) -> str:
        return f"{version}/_sources"

    def _versions(self, layer: str, table: str) -> list[str]:
        """The folders of all versions that were written to their end."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path(layer, table)}/*/_SUCCESS")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return [file.getPath().getParent().toString() for file in files or []]

    def exists(self, layer: str, table: str) -> bool:
        return bool(self._versions(layer, table))

    def current(self, layer: str, table: str) -> str:
        """The newest version that was written to its end."""
        versions = self._versions(layer, table)
        if not versions:
            raise FileNotFoundError(f"{self.path(layer, table)} holds no complete version")
        return max(versions)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.current(layer, table))

    def write_silver_and_gold(self, df: DataFrame, table: str) -> DataFrame:
        """Write the cleaned rows once to silver, then copy those files to gold.

        The input is scanned and transformed once; gold is written from this run's
        silver files, so nothing is held in executor memory between the writes.
        """
        silver = self.write(df, "silver", table)
        return self.spark.read.parquet(self.write(self.spark.read.parquet(silver), "gold", table))

    def parts(self, layer: str, table: str) -> list[str]:
        """Names of the parts of a table that is stored in parts, each written like a table of its own."""
        return sorted({path.split("/")[-2] for path in self._versions(layer, f"{table}/*")})

    def read_parts(self, layer: str, table: str, only: list[str] | None = None) -> DataFrame | None:
        """All parts of a table, or those named; null if there are none."""
        names = [part for part in self.parts(layer, table) if only is None or part in only]
        return self.spark.read.parquet(*[self.current(layer, f"{table}/{part}") for part in names]) if names else None
