"""Intermediate tables in the folder that the cluster shares for checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="aerolake-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


class Scratch:
    """Tables of one job run, each written once so that a lost executor costs no earlier work.

    A table that the returned result still reads stays in the checkpoint folder;
    ``drop`` removes one that nothing reads any more.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/aerolake-{uuid.uuid4().hex}"
        self._made: dict[int, str] = {}

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a plain scan of it."""
        path = self.new_path()
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(stored)] = path
        return stored

    def new_path(self) -> str:
        """A folder of this run that does not exist yet."""
        return f"{self.folder}/{uuid.uuid4().hex}"

    def drop(self, stored: DataFrame) -> None:
        path = self._made.get(id(stored))
        if path:
            jvm = self.spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
