"""Mixing sources to target weights by Poisson replication, in DataFrame functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.scratch import Scratch

# A table of rates up to this many sources is broadcast; a larger one is joined by shuffle.
BROADCAST_SOURCES = 10_000


@dataclass(frozen=True)
class MixParams:
    """What the mixture should look like.

    ``weights`` names each source's share of the mixed documents, in any unit;
    sources that it leaves out get none. Without it a source weighs its document
    count to the power ``exponent``, which lifts small sources. ``size`` is the
    length of the mixture against the input, and ``seed`` fixes all draws.
    """

    weights: dict[str, float] | None = None
    exponent: float = 0.7
    size: float = 1.0
    seed: int = 17


def repetition_rates(docs: DataFrame, source_col: str, params: MixParams) -> DataFrame:
    """Per source: its documents, and how often each of them should occur on average."""
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("documents"))
    if params.weights is None:
        weight = F.pow("documents", F.lit(params.exponent))
    else:
        named = F.create_map(*[F.lit(x) for item in params.weights.items() for x in item])
        weight = F.coalesce(named[F.col("source").cast("string")].cast("double"), F.lit(0.0))
    counts = counts.withColumn("weight", weight)
    total = counts.agg(F.sum("weight").alias("weight"), F.sum("documents").alias("documents")).first()
    copies = params.size * (total["documents"] or 0) / (total["weight"] or 1.0)
    return counts.select("source", "documents", (F.col("weight") * copies / F.col("documents")).alias("rate"))


def _poisson_steps(rates: DataFrame) -> DataFrame:
    """Add to each rate the cumulative Poisson probabilities of 0, 1, 2, ... copies.

    The list ends where the rest is below what a 53-bit draw can tell from 1.
    """
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20)
    upto = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.when(F.col("k") > 0, F.log("k")).otherwise(0.0)).over(upto)
    at_k = F.when(F.col("k") == 0, F.exp(-F.col("rate"))).otherwise(
        F.exp(F.col("k") * F.log("rate") - F.col("rate") - F.col("log_factorial")))
    steps = (rates.where("rate > 0").select("*", F.explode(F.sequence(F.lit(0).cast("long"), most)).alias("k"))
             .withColumn("log_factorial", log_factorial)
             .withColumn("step", F.sum(at_k).over(upto)))
    return steps.groupBy("source").agg(F.array_sort(F.collect_list("step")).alias("steps"))


def _uniform(draw: Column) -> Column:
    """A number strictly between 0 and 1 from the upper 53 bits of a hash."""
    return (F.shiftrightunsigned(draw, 11).cast("double") + 0.5) / float(1 << 53)


def mix_sources(docs: DataFrame, params: MixParams = MixParams(), source_col: str = "source",
                id_col: str = "doc_id", text_col: str = "text", copy_col: str | None = "copy") -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in random order.

    A document's number of copies is a Poisson draw with its source's mean rate,
    inverted from a hash of seed, id and text: a rerun gives the same mixture, and
    equal rows get equal counts. Each copy is a full input row, with ``copy_col``
    counting from 1 unless that is None (an input column of that name is replaced).
    A null source is a source of its own; other nulls are values like any other.
    Copies are dealt to random partitions and stand there in random order.
    """
    rates = Scratch(docs.sparkSession).table(_poisson_steps(repetition_rates(docs, source_col, params)))
    few = rates.count() <= BROADCAST_SOURCES
    columns = [c for c in docs.columns if c != copy_col]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                         F.col(source_col).alias("of"),
                         F.xxhash64(F.lit(params.seed), F.col(id_col), F.col(text_col)).alias("draw"))
    drawn = packed.join(F.broadcast(rates) if few else rates, F.col("of").eqNullSafe(F.col("source")))
    copies = F.size(F.filter("steps", lambda step: step < _uniform(F.col("draw"))))
    order = F.xxhash64(F.lit(params.seed), "draw", "copy")
    mixed = (drawn.select("row", "draw", copies.alias("copies")).where("copies > 0")
             .select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
             .select("row", "copy", order.alias("order"))
             .repartition("order").sortWithinPartitions("order"))
    return mixed.select("row.*", *([F.col("copy").alias(copy_col)] if copy_col else []))
