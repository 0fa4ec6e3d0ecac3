"""Session settings and the storage roots that jobs write under."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for date parts, adaptive
# execution for runtime join choice, partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "aerolake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder for the bronze, silver and gold layers and landed streams.

    ``aerolake.warehouse.dir`` wins; otherwise a folder inside the session's
    SQL warehouse, which on a cluster is shared storage.
    """
    explicit = spark.conf.get("aerolake.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/aerolake"


def source_tag(source_dir: str) -> str:
    """Short stable tag of an input folder, to keep outputs of different inputs apart."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
