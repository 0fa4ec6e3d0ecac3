"""Model versions: a training log table and saved model pairs keyed by version."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.schemas import TRAINING_RUNS

LOG_COLUMNS = ["model_version", "accuracy", "mae", "training_timestamp"]


class DuplicateVersionError(RuntimeError):
    """The version is already in the training log."""


def utc_time(clock: dt.datetime | None = None) -> dt.datetime:
    """The given time, or now, in UTC; a time without a zone is UTC."""
    clock = clock or dt.datetime.now(dt.timezone.utc)
    return clock.replace(tzinfo=dt.timezone.utc) if clock.tzinfo is None else clock.astimezone(dt.timezone.utc)


def version_of(clock: dt.datetime) -> str:
    """v plus the UTC time as yyyyMMdd_HHmm."""
    return "v" + utc_time(clock).strftime("%Y%m%d_%H%M")


def latest_model(log: DataFrame) -> DataFrame:
    """The row with the newest timestamp; ties to the larger version, then the larger accuracy.

    Rows without a timestamp never win. A bounded ordered take of one row.
    """
    return (log.where(F.col("training_timestamp").isNotNull())
            .orderBy(F.col("training_timestamp").desc(), F.col("model_version").desc_nulls_last(),
                     F.col("accuracy").desc_nulls_last())
            .limit(1).select(*LOG_COLUMNS))


class ModelRegistry:
    """Training log at ``<root>/training_log`` and models at ``<root>/models/<version>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/training_log"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p))

    def log_exists(self) -> bool:
        return self._exists(f"{self.log_path}/_SUCCESS")

    def read_log(self) -> DataFrame:
        if not self.log_exists():
            return self.spark.createDataFrame([], TRAINING_RUNS).withColumn(
                "training_timestamp", F.col("training_timestamp").cast("timestamp"))
        return self.spark.read.parquet(self.log_path)

    def create_log(self, initial: DataFrame | None = None) -> None:
        """Create the log if missing, optionally holding earlier runs."""
        if self.log_exists():
            return
        rows = initial if initial is not None else self.read_log()
        rows.select(*LOG_COLUMNS).write.mode("overwrite").parquet(self.log_path)

    def has_version(self, version: str) -> bool:
        return not self.read_log().where(F.col("model_version") == version).isEmpty()

    def append(self, version: str, accuracy: float, mae: float, clock: dt.datetime) -> None:
        """Add one run; refuse a version that is already logged (the log stays unchanged)."""
        if self.has_version(version):
            raise DuplicateVersionError(f"{version} is already in the training log")
        row = self.spark.createDataFrame(
            [(version, float(accuracy), float(mae), utc_time(clock))],
            "model_version string, accuracy double, mae double, training_timestamp timestamp")
        row.write.mode("append").parquet(self.log_path)

    def model_path(self, version: str, name: str) -> str:
        return f"{self.root}/models/{version}/{name}"

    def save(self, version: str, models: dict[str, PipelineModel]) -> None:
        for name, model in models.items():
            model.write().overwrite().save(self.model_path(version, name))

    def has_models(self, version: str, names: list[str]) -> bool:
        return all(self._exists(self.model_path(version, n)) for n in names)

    def load(self, version: str, names: list[str]) -> dict[str, PipelineModel]:
        return {n: PipelineModel.load(self.model_path(version, n)) for n in names}
