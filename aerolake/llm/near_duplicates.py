"""Near-duplicate documents by word shingles: similarity sketches, banding, exact confirmation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.components import connected_components
from aerolake.llm.scratch import Scratch

_EMPTY_BIN = np.uint64(0xFFFFFFFFFFFFFFFF)


@dataclass(frozen=True)
class NearDuplicateParams:
    """``percent``: two documents are linked when 100 * intersection >= percent * union.

    With 30 bands of 5 coordinates a pair exactly at 80 % shares no band, and so
    goes unseen, once in 150,000 times; closer pairs are missed less often.
    ``cell_documents`` and ``cell_shingles`` bound what one comparison task holds.
    """

    shingle_words: int = 4
    percent: int = 80
    bands: int = 30
    band_coordinates: int = 5
    cell_documents: int = 1000
    cell_shingles: int = 1_000_000


def shingle_sets(batch: pa.RecordBatch, column: str, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row, words compared with A-Z lower-cased.

    A row with fewer than ``size`` words has its whole word sequence as one
    shingle; a row without words, or null, has none.
    """
    offsets, data = W.binary_buffers(batch.column(column))
    start, end, first = W.word_spans(offsets, data)
    hashes = W.word_hashes(data, start, end, lower=True)
    windows = W.window_hashes(hashes, size)
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= size:
            yield np.unique(windows[lo:hi - size + 1])
        elif hi > lo:
            yield W.window_hashes(hashes[lo:hi], int(hi - lo)) + np.uint64(hi - lo)
        else:
            yield windows[:0]


class Sketcher:
    """Fast similarity sketches: two sets agree in each coordinate with their Jaccard similarity.

    In each round every element falls into one hashed bin, which keeps the least
    value it has seen; an element of an earlier round always wins. A set larger
    than the sketch fills nearly all bins in the first round. From round ``size``
    on, round ``size + i`` puts every element into bin ``i``, so every bin fills.
    """

    def __init__(self, size: int):
        self.size = size
        self.seeds = W.mix(np.arange(1, 2 * size + 1, dtype=np.uint64))

    def sketch(self, elements: np.ndarray) -> np.ndarray:
        bins = np.full(self.size, _EMPTY_BIN)
        done, at_once = 0, max(1, 2 * self.size // len(elements))
        while done < 2 * self.size and bins.max() == _EMPTY_BIN:
            rounds = np.arange(done, min(done + at_once, 2 * self.size))
            h = W.mix(elements[None, :] ^ self.seeds[rounds, None])
            # The round stands above the hashed value, which keeps 53 bits.
            value = (h >> np.uint64(11)) | (rounds.astype(np.uint64) << np.uint64(53))[:, None]
            into = (h & np.uint64(0xFFFFFFFF)) * np.uint64(self.size) >> np.uint64(32)
            late = rounds >= self.size
            into[late] = (rounds[late] - self.size)[:, None]
            np.minimum.at(bins, into.ravel().astype(np.intp), value.ravel())
            done += at_once
        return bins


def _sketch_rows(p: NearDuplicateParams):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(p.bands * p.band_coordinates)
        salt = W.mix(np.arange(p.bands, dtype=np.uint64))
        for batch in (part for whole in batches for part in W.slices(whole, "text")):
            sizes, keys, bands = [], [], []
            for elements in shingle_sets(batch, "text", p.shingle_words):
                sizes.append(len(elements))
                keys.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest())
                if len(elements):
                    bins = sketcher.sketch(elements).reshape(p.bands, -1)
                    key = salt.copy()
                    for i in range(p.band_coordinates):
                        key = W.mix(key + bins[:, i])
                    bands.append(key.view(np.int64))
            ends = np.cumsum([0, *(p.bands * (n > 0) for n in sizes)], dtype=np.int32)
            values = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["id", "n_shingles", "set_key", "bands"])
    return rows


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach the similarity, by exact intersection sizes."""
    n = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), n)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    renumbered = np.cumsum(seen > 1) - 1
    owner, column = owner[shared], renumbered[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (n[:, None] + n[None, :] - common)


def _links_of_cell(p: NearDuplicateParams):
    def links(cell: pa.Table) -> pa.Table:
        ids = cell.column("id").to_numpy()
        sets = [s for batch in cell.to_batches() for part in W.slices(batch, "text")
                for s in shingle_sets(part, "text", p.shingle_words)]
        near = _linked(sets, p.percent)
        a, b, left = [], [], np.ones(len(ids), bool)
        while left.any():
            group = np.zeros(len(ids), bool)
            edge = np.zeros(len(ids), bool)
            edge[np.argmax(left)] = True
            while edge.any():
                group |= edge
                edge = near[edge].any(axis=0) & ~group
            left &= ~group
            members = ids[group]
            b.append(members[members != members.min()])
            a.append(np.full(len(b[-1]), members.min()))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
    return links


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          params: NearDuplicateParams = NearDuplicateParams()) -> DataFrame:
    """Group documents that are connected through near-duplicate links.

    Returns one row per input row: the id, ``n_shingles`` (size of its shingle
    set), ``component_id`` (smallest id reachable, its own included) and ``kept``
    (whether the row's id is that smallest one). Texts without words are linked
    with nothing. Ids are integers; rows that repeat an id count as one document
    with the links of all its texts, and rows with a null id take no part: their
    component is null and they are kept.

    Documents with equal sets are folded into their smallest id first. The others
    meet in buckets of equal bands; buckets with the same members count once.
    Members of a bucket are compared exactly, in cells of bounded size, and a cell
    returns one link per connected document rather than its pairs.
    """
    p = params
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = scratch.table(texts.mapInArrow(
        _sketch_rows(p), "id long, n_shingles long, set_key binary, bands array<long>"))

    # Stored, so that the join on the same key further down can split the rows of one frequent text.
    sets = scratch.table(sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy("set_key")
                         .agg(F.min(F.struct("id", "bands")).alias("first"), F.max("n_shingles").alias("n")))
    in_bucket = scratch.table(sets.select(F.col("first.id").alias("id"), "n",
                                          F.explode("first.bands").alias("bucket")))
    members = [F.count("id"), F.bit_xor(F.xxhash64("id")), F.bit_xor(F.xxhash64("id", F.lit(1)))]
    buckets = (in_bucket.groupBy("bucket")
               .agg(F.struct(*members).alias("members"), F.count("id").alias("size"),
                    F.sum("n").alias("shingles"))
               .where("size > 1").groupBy("members")
               .agg(F.min(F.struct("bucket", "size", "shingles")).alias("one")).select("one.*"))
    blocks = F.ceil(F.greatest(F.col("size") / p.cell_documents, F.col("shingles") / p.cell_shingles))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cells = (in_bucket.join(buckets.withColumn("blocks", blocks), "bucket")
             .select("id", "bucket", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("id", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))
    links = (cells.join(texts, "id").groupBy("cell")
             .applyInArrow(_links_of_cell(p), "a long, b long"))
    components = connected_components(links, scratch)

    firsts = sets.select("set_key", F.col("first.id").alias("first_id"))
    found = (sketches.select("id", "n_shingles", "set_key").join(firsts, "set_key", "left")
             .join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
             .withColumn("component_id", F.coalesce("component_id", "first_id", "id")))
    component = F.when(F.col("id").isNotNull(), F.col("component_id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
