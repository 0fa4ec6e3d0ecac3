"""Reading the raw input tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.streaming.landing import path_exists


def input_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw input table from ``source_dir`` with its fixed schema.

    Column pruning and filters reach the Parquet scan because the read is a
    plain relation; the model log's zone-less clock becomes a session timestamp.
    """
    df = spark.read.schema(schemas.INPUTS[name]).parquet(input_path(source_dir, name))
    if name == "training_runs":
        df = df.withColumn("training_timestamp", F.col("training_timestamp").cast("timestamp"))
    return df


def input_stream(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream: files that appear later are new data.

    Of a table that another stream has landed, only its committed files are read.
    """
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = input_path(source_dir, name)
    if path_exists(spark, f"{landed}/_spark_metadata"):
        return reader.parquet(landed)
    # A glob path lets a single-file table act as a stream source.
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")
