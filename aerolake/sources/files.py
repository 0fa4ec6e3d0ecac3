"""CSV files with a header: explicit-schema reads and overwrite or append writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting: a quote inside a value is doubled. A null is an empty field and an
# empty text a quoted one; spaces and tabs at the edges of a value are part of it.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# Stands for a quoted empty field while a file is read; no CSV text holds this control character.
_EMPTY = "\u0000"


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             **options: str) -> DataFrame:
    """Read a CSV folder or file with a header; without a schema the types are inferred.

    Large files are read by many tasks at once. Only values that hold line breaks
    need ``multiLine="true"``, with which one task reads a whole file.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, "emptyValue": _EMPTY, **options})
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path).replace(_EMPTY, "")


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> None:
    """Write a CSV folder with one header line per file; mode overwrite or append."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be overwrite or append")
    df.write.mode(mode).options(**{**CSV_OPTIONS, **options}).csv(path)
