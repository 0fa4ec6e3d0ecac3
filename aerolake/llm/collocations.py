"""Finds words that belong together, by counting phrases in a graph of overlapping word runs.

A node of the graph is a run of words, an edge the run that is one word longer. Only the
longest runs are counted in the texts, one from each place. Every other count follows from
them: what flows out of a node through its edges, plus what ends there because its piece of
text ends. A node whose whole flow passes through one edge is no branching point and is
merged into the longer phrase.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.scratch import Scratch

# Every byte that ends a piece becomes a line end, and A-Z become lower-case.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A
_LINE_END = 0x0A
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class PhraseParams:
    """``longest`` is the most words a phrase may have, ``min_count`` the fewest occurrences.

    ``filter_bits`` sets the size of the filter of frequent word pairs, 2 ** ``filter_bits``
    bits in every task. A small filter lets rare pairs pass, which costs time and no result.
    """

    longest: int = 5
    min_count: int = 100
    filter_bits: int = 26


class _Pieces:
    """Words of a batch of texts, and which of them follow each other within a piece."""

    def __init__(self, batch: pa.RecordBatch):
        offsets, data = W.binary_buffers(batch.column("text"))
        self.data = _PLAIN[data]
        self.start, self.end, first = W.word_spans(offsets, self.data)
        self.row = np.repeat(np.arange(batch.num_rows), np.diff(first))
        breaks = np.concatenate([[0], np.cumsum(self.data == _LINE_END)])[self.start]
        self.joined = (self.row[1:] == self.row[:-1]) & (breaks[1:] == breaks[:-1]) if len(self.row) else np.zeros(0, bool)
        group = batch.column("group_key").to_numpy().view(np.uint64)[self.row]
        self.hash = W.word_hashes(self.data, self.start, self.end) + W.mix(group)

    def pairs(self) -> np.ndarray:
        """A hash of each word with the next one."""
        return W.window_hashes(self.hash, 2)


def _count_pairs(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in W.slices(whole, "text", SLICE_BYTES)):
            pieces = _Pieces(batch)
            slot, n = np.unique(pieces.pairs()[pieces.joined] >> np.uint64(64 - bits), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(n)], ["slot", "n"])
    return run


def _frequent_pairs(texts: DataFrame, p: PhraseParams) -> np.ndarray:
    """One bit for each slot of pair hashes, set if its pairs occur ``min_count`` times together.

    A pair with enough occurrences is always in a set slot. What comes to the driver has a
    fixed size of at most 2 ** filter_bits bits, in words of 64.
    """
    slots = texts.mapInArrow(_count_pairs(p.filter_bits), "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    bit = F.expr("shiftleft(1L, slot & 63)")
    found = (slots.where(F.col("n") >= p.min_count).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(bit).alias("bits")).toArrow())
    filled = np.zeros(1 << (p.filter_bits - 6), np.uint64)
    filled[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return filled


def _longest_runs(frequent, p: PhraseParams) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count, per slice of text, the longest run from each word on.

    A run also ends before a pair that is too rare for any phrase: no phrase with enough
    occurrences holds such a pair, so none loses an occurrence.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = frequent.value
        for batch in (part for whole in batches for part in W.slices(whole, "text", SLICE_BYTES)):
            pieces = _Pieces(batch)
            if not len(pieces.start):
                continue
            slot = pieces.pairs() >> np.uint64(64 - p.filter_bits)
            follows = pieces.joined & ((filled[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)) == 1)
            n = len(pieces.start)
            size = np.ones(n, np.int8)
            key = pieces.hash.copy()
            open_ = np.ones(n, bool)
            for step in range(1, p.longest):
                more = np.zeros(n, bool)
                more[:n - step] = open_[:n - step] & follows[step - 1:]
                open_ = more
                at = np.flatnonzero(more)
                size[at] += 1
                key[at] = W.mix(key[at] * np.uint64(3) + pieces.hash[at + step])
            _, at, count = np.unique(key, return_index=True, return_counts=True)
            # Words and the gaps between them are one binary column; every second entry is a word.
            cuts = np.column_stack([pieces.start, pieces.end]).ravel().astype(np.int32)
            parts = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(pieces.data)])
            columns = [parts.take(pa.array(np.where(size[at] > k, 2 * (at + k), 0), mask=size[at] <= k))
                       for k in range(p.longest)]
            phrase = pc.binary_join_element_wise(*columns, " ", null_handling="skip")
            yield pa.RecordBatch.from_arrays(
                [batch.column("group").take(pa.array(pieces.row[at])), phrase, pa.array(size[at].astype(np.int32)),
                 pa.array(count)], ["group", "phrase", "size", "n"])
    return run


def phrase_counts(docs: DataFrame, params: PhraseParams = PhraseParams(), group_col: str = "lang",
                  text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases that occur often enough, and of all words, for each value of ``group_col``.

    Returns ``(group, phrase, size, a)`` for phrases of 1 to ``longest`` words that occur at
    least ``min_count`` times, and ``(group, n)`` with the number of all words. A phrase is
    words joined by one space, within a piece of text.
    """
    p, spark = params, docs.sparkSession
    scratch = Scratch(spark)
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"),
                        F.col(text_col).alias("text")).where("text <> ''")
    texts = texts.select("group", F.xxhash64("group").alias("group_key"), "text")
    frequent = spark.sparkContext.broadcast(_frequent_pairs(texts, p))
    runs = texts.mapInArrow(_longest_runs(frequent, p), "group string, phrase string, size int, n long")
    edges = scratch.table(runs.groupBy("group", "phrase", "size").agg(F.sum("n").alias("n")))
    totals = scratch.table(edges.groupBy("group").agg(F.sum("n").alias("n")))
    nodes, levels = None, []
    for size in range(p.longest, 0, -1):
        ending = edges.where(F.col("size") == size).select("group", "phrase", "n")
        if nodes is not None:
            flow = nodes.select("group", F.substring_index("phrase", " ", size).alias("phrase"), "n")
            ending = scratch.table(ending.unionByName(flow).groupBy("group", "phrase").agg(F.sum("n").alias("n")))
        nodes = ending
        levels.append(nodes.where(F.col("n") >= p.min_count).select(
            "group", "phrase", F.lit(size).alias("size"), F.col("n").alias("a")))
    return scratch.table(functools.reduce(DataFrame.unionByName, levels)), totals


def collocations(docs: DataFrame, top: int = 2000, params: PhraseParams = PhraseParams(), group_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each group whose words occur together more than by chance.

    A phrase of 2 words or more with ``a`` occurrences is cut in two at each place; with
    ``l`` and ``r`` occurrences of the parts and ``n`` words in the group, the cut scores
    1000 * a * n / (l * r), rounded down. The lowest cut counts (ties: the first). Phrases
    that never occur outside a longer one are merged into it. Returns ``group_col``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties in score go by
    ``a``, then by phrase.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at
    spaces and tabs; A-Z are lower-cased. A null group counts as ``und``; null and empty
    texts have no words; repeated rows count each time.
    """
    counted, totals = phrase_counts(docs, params, group_col, text_col)
    phrases = counted.where("size > 1")
    # A longer phrase with the same count means the same count for each one between, so one word more is enough.
    first_words, last_words = F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")
    passed = (phrases.where("size > 2").select("group", "a", F.explode(F.array(first_words, last_words)).alias("phrase"))
              .groupBy("group", "phrase").agg(F.max("a").alias("passed")))
    branching = phrases.join(passed, ["group", "phrase"], "left").where("passed IS NULL OR passed < a")
    cuts = (branching.select("group", "phrase", "size", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)")))
    part = counted.select("group", F.col("phrase").alias("left"), F.col("a").alias("l"))
    scored = (cuts.join(part, ["group", "left"]).join(part.withColumnsRenamed({"left": "right", "l": "r"}), ["group", "right"])
              .join(totals, "group"))
    wide = {c: F.col(c).cast("decimal(38,0)") for c in "alrn"}
    product = (wide["a"] * wide["n"]).cast("decimal(38,0)") * F.lit(1000).cast("decimal(4,0)")
    score = F.call_function("div", product.cast("decimal(38,0)"), (wide["l"] * wide["r"]).cast("decimal(38,0)"))
    lowest = scored.withColumn("score", score).groupBy("group", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")).select("group", "phrase", "best.*")
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("group").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
