"""Exact top-k search by inner product: columnar branch-and-bound over blocks of vectors.

Vectors stand in columns, one row per dimension. Scores are added up a few dimensions
at a time; after each step the mass that is left in query and candidate bounds the
rest of their product, and candidates that can no longer enter the top k are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.scratch import Scratch


@dataclass(frozen=True)
class TopKParams:
    """Number of results, dimensions added per step, and vectors per block.

    A task holds about ``task_bytes`` of queries and as much of candidates, so the
    table is copied once for each ``task_bytes`` of queries. There are at least
    ``parts`` parts of candidates, for tasks to share the work of a small table.
    """

    k: int = 5
    step: int = 16
    block: int = 4096
    task_bytes: int = 64 << 20
    parts: int = 8


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows ``(id, vector)`` as blocks ``(block, ids, values)`` of at most ``size`` vectors.

    Each task packs what it reads, so no row moves and a block has one owner.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                values = part.column("vector").flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([part.column("id").to_numpy().tobytes()], pa.binary()),
                    "values": pa.array([values.reshape(part.num_rows, -1).T.tobytes()], pa.binary())})
    return vectors.mapInArrow(rows, "ids binary, values binary").withColumn("block", F.monotonically_increasing_id())


class _Best:
    """The k best candidates so far of one query: highest score, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))
        # Rows that repeat an id count once, with the best score among them.
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:self.k]
        self.scores, self.ids = scores[order], ids[order]

    def least(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self.k else -np.inf


def _search_block(best: list[_Best], query_ids: np.ndarray, queries: np.ndarray,
                  ids: np.ndarray, columns: np.ndarray, step: int) -> None:
    """Update the results of a block of queries with a block of candidates.

    Integer products up to 2**53 are exact in double precision; larger ones are
    added up as 64-bit integers.
    """
    dims = len(columns)
    largest = float(np.abs(columns).max(initial=0)) * float(np.abs(queries).max(initial=0)) * dims
    kind = np.float64 if largest < 2 ** 53 else np.int64
    columns, queries = columns.astype(kind), queries.astype(kind)
    cuts = range(0, dims, step)
    left = np.stack([np.sqrt((columns[c:].astype(np.float64) ** 2).sum(axis=0)) for c in [*cuts, dims]])
    own = np.stack([np.sqrt((queries[c:].astype(np.float64) ** 2).sum(axis=0)) for c in [*cuts, dims]])
    for q, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        if best[q].least() == -np.inf:
            first, alive = alive[:16 * best[q].k], alive[16 * best[q].k:]
            best[q].add((queries[:, q] @ columns[:, first]).astype(np.int64), ids[first])
        score, least = np.zeros(len(alive), kind), best[q].least()
        for i, cut in enumerate(cuts):
            score = score + queries[cut:cut + step, q] @ columns[cut:cut + step, alive]
            # The slack covers the rounding of the two norms.
            enough = score + left[i + 1, alive] * own[i + 1, q] * (1 + 1e-9) >= least
            alive, score = alive[enough], score[enough]
        best[q].add(score.astype(np.int64), ids[alive])


def _unpacked(blocks: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """The blocks of a table: ids, and their vectors in columns."""
    ids = [np.frombuffer(held.as_py(), np.int64) for held in blocks.column("ids")]
    return [(own, np.frombuffer(held.as_py(), np.int64).reshape(-1, len(own)))
            for own, held in zip(ids, blocks.column("values"))]


def _search(p: TopKParams):
    """Best candidates of one part for one group of queries."""
    def rows(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [pa.table({"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})]
        parts = _unpacked(candidates)
        for query_ids, values in _unpacked(queries):
            best = [_Best(p.k) for _ in query_ids]
            for ids, columns in parts:
                _search_block(best, query_ids, values, ids, columns, p.step)
            found.append(pa.table({"query_id": np.repeat(query_ids, [len(b.ids) for b in best]),
                                   "id": np.concatenate([b.ids for b in best]),
                                   "score": np.concatenate([b.scores for b in best])}))
        return pa.concat_tables(found)
    return rows


def exact_top_k(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: float = 256.0, params: TopKParams = TopKParams()) -> DataFrame:
    """The k rows with the highest integer inner product for each query row.

    Components become ``floor(scale * x)``. Queries are the rows of ``vectors`` where
    ``is_query`` holds; candidates are all rows but those with the query's own id.
    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, ties to smaller ids.
    Vectors that are null, empty, or hold null or non-finite components take no part,
    nor do rows with a null id; vectors of different lengths do not meet.

    Every group of queries meets every part of the candidates, in a task of bounded
    size. The task keeps the best of each query while it goes through its candidates,
    so bounds tighten and it returns k rows per query.
    """
    p = params
    vector, finite = F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col(id_col).isNotNull() & vector.isNotNull() & (F.size(vector) > 0)
                           & F.forall(vector, finite))
    packed = usable.select(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"),
                           F.size(vector).alias("dims"),
                           F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    scratch = Scratch(vectors.sparkSession)
    found = None
    for (dims,) in packed.select("dims").distinct().collect():
        same = packed.where(F.col("dims") == dims)
        candidates = scratch.table(_blocks(same.select("id", "vector"), p.block))
        queries = scratch.table(_blocks(same.where("is_query").select("id", "vector"), p.block))
        groups, parts = (max(least, -(-(blocks.agg(F.sum(F.octet_length("values"))).first()[0] or 0) // p.task_bytes))
                         for blocks, least in ((queries, 1), (candidates, p.parts)))
        # Blocks are dealt in turn: by their number within a task, and by the task's, which stands above 33 bits.
        # Keys of both sides are of one type, since equal numbers of two types are hashed to different tasks.
        turn = F.col("block") + F.shiftright("block", 33)
        # Each side goes once to every group or part of the other.
        asked = queries.select("ids", "values", F.pmod(turn, F.lit(groups)).cast("int").alias("group"),
                               F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        searched = candidates.select("ids", "values", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
                                     F.pmod(turn, F.lit(parts)).cast("int").alias("part"))
        part = asked.groupBy("group", "part").cogroup(searched.groupBy("group", "part")).applyInArrow(
            _search(p), "query_id long, id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= p.k)
            .select("query_id", "rank", "id", "score"))
