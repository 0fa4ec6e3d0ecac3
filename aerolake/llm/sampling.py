"""Bounded samples of labelled rows, for fitting a classifier on one machine."""

from __future__ import annotations

import functools
import operator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.scratch import Scratch


def labelled_sample(rows: DataFrame, label_col: str, id_col: str, per_label: int, seed: int = 5) -> DataFrame:
    """About ``per_label`` rows of each label (all, if it has fewer), never more than that by a fifth.

    Rows are drawn by a hash of their id, so a rerun draws the same ones. One pass
    counts the labels and one reads the drawn rows; nothing is sorted or shuffled.
    Rows with a null label are left out. ``draw`` is that hash as a number from 0 to 1,
    and ``weight`` tells how many labelled rows a drawn one stands for.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 32)) / float(1 << 32)
    rows = rows.where(F.col(label_col).isNotNull()).withColumn("draw", draw)
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not counts:
        return rows.withColumn("weight", F.lit(1.0)).limit(0)
    weight = F.coalesce(*[F.when(F.col(label_col) == label, max(1.0, n / per_label)) for label, n in counts.items()])
    chosen = functools.reduce(operator.or_, [
        (F.col(label_col) == label) & (F.col("draw") < per_label / n) for label, n in counts.items()])
    return rows.where(chosen).withColumn("weight", weight).limit(int(1.2 * per_label * len(counts)) + 1)


def collect_texts(sample: DataFrame, label_col: str, text_col: str, bytes_per_label: int) -> pa.Table:
    """Bring a drawn sample to the driver, at most ``bytes_per_label`` of text for each label, sorted by ``draw``.

    Texts are taken whole, in the order of ``draw``, until the next one would pass the
    bound; ``weight`` then also stands for the rows left out. A text over a sixteenth
    of the bound is passed over, so that a label is never learned from a few texts.
    """
    spark = sample.sparkSession
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).alias("size")
    stored = Scratch(spark).table(sample.withColumn("_at", F.monotonically_increasing_id()))
    drawn = stored.select("_at", F.col(label_col).alias("label"), "draw", "weight", size).toPandas().sort_values(["draw", "_at"])
    kept = drawn[drawn["size"] <= bytes_per_label / 16]
    kept = kept[kept.groupby("label")["size"].cumsum() <= bytes_per_label]
    more = kept["label"].map(drawn["label"].value_counts()) / kept["label"].map(kept["label"].value_counts())
    chosen = spark.createDataFrame(kept.assign(weight=kept["weight"] * more.astype(float))[["_at", "weight"]], "_at long, weight double")
    return stored.drop("weight").join(F.broadcast(chosen), "_at").drop("_at").toArrow().sort_by("draw")
