"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

A first graph links vectors that random hyperplanes leave close together. Each round
of NN-descent then introduces the neighbours of a vector to each other, since a
neighbour's neighbour is likely to be a neighbour, and every vector keeps its best.
Queries walk the finished graph from vector to better vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.scratch import Scratch


@dataclass(frozen=True)
class GraphParams:
    """Size of the graph and effort of building and searching it.

    ``degree`` links leave each vector; ``orders`` random orders give the first
    graph, in leaves of ``leaf`` vectors. Rounds of NN-descent improve it, in which a
    vector learns of at most ``introduced`` others in each group that it belongs to,
    until a round changes no more than the share ``settled`` of all links.
    In the finished graph its ``back`` closest vectors link to it in turn.
    A query keeps its ``beam`` best vectors and looks at the neighbours of the best
    ``expand`` new ones in each step, until it has looked at those of its whole beam.
    """

    degree: int = 32
    orders: int = 20
    leaf: int = 1024
    settled: float = 0.01
    introduced: int = 16
    group: int = 64
    back: int = 4
    beam: int = 100
    expand: int = 30
    seed: int = 29


# Links to the closest vectors, or, as ``entry``, to where a query starts.
_LINKS = "id long, entry boolean, links array<long>, scores array<float>"


def _link_rows(ids: np.ndarray, links: np.ndarray, scores: np.ndarray, ends: np.ndarray,
               entry: np.ndarray | bool = False) -> pa.RecordBatch:
    ends = pa.array(ends.astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(np.full(len(ids), entry)), pa.ListArray.from_arrays(ends, pa.array(links)),
         pa.ListArray.from_arrays(ends, pa.array(scores.astype(np.float32)))], ["id", "entry", "links", "scores"])


def _packed(vectors: np.ndarray) -> pa.Array:
    """Rows of a matrix as bytes, which travel faster than lists."""
    rows = np.ascontiguousarray(vectors, np.float32)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (4 * rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(rows.tobytes())])


def _matrix(column: pa.Array) -> np.ndarray:
    """Packed vectors as rows of a matrix."""
    _, data = W.binary_buffers(column)
    return np.frombuffer(data.tobytes(), np.float32).reshape(len(column), -1)


def _closest(ids: np.ndarray, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a small group the ids and scores (minus half the squared distance) of its n closest others."""
    half = np.einsum("ij,ij->i", vectors, vectors) / 2
    scores = vectors @ vectors.T - half[:, None] - half
    np.fill_diagonal(scores, -np.inf)
    n = min(n, len(ids) - 1)
    best = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    return ids[best], np.take_along_axis(scores, best, axis=1)


def _largest(asked: np.ndarray, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and inner products, without the padding, of the n largest among a group for some of its members."""
    scores = vectors[asked, :-1] @ vectors[:, :-1].T
    scores[np.arange(len(asked)), asked] = -np.inf
    n = min(n, len(vectors) - 1)
    best = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    return best, np.take_along_axis(scores, best, axis=1)


def _signs(p: GraphParams, dims: int):
    """Per random order a number whose bits tell on which side of 62 hyperplanes a vector lies."""
    planes = np.random.default_rng(p.seed).normal(size=(dims, 62 * p.orders)).astype(np.float32)
    powers = np.int64(1) << np.arange(61, -1, -1, dtype=np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            sides = (vectors[:, :dims] @ planes > 0).reshape(batch.num_rows, p.orders, 62)
            codes = pa.ListArray.from_arrays(
                pa.array(np.arange(0, p.orders * batch.num_rows + 1, p.orders, dtype=np.int32)),
                pa.array((sides @ powers).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("asked"), _packed(vectors), codes],
                                             ["id", "asked", "vector", "codes"])
    return rows


def _leaf_links(p: GraphParams):
    """Link each vector with the closest ones among its neighbours in sorted order.

    These point in similar directions, whatever their lengths. The largest inner products
    are often with much longer vectors, which are far away; queries get entries there.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            order, is_asked = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("order", "asked"))
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(order)) + 1, [len(ids)]]).tolist()
            leaves = [(at, min(at + p.leaf, stop)) for begin, stop in zip(cuts[:-1], cuts[1:])
                      for at in range(begin, stop, p.leaf)]
            for at, stop in leaves:
                part = ids[at:stop]
                if len(part) > 1:
                    links, scores = _closest(part, vectors[at:stop], p.introduced)
                    yield _link_rows(part, links.ravel(), scores.ravel(), np.arange(len(part) + 1) * links.shape[1])
                    asked = np.flatnonzero(is_asked[at:stop])
                    if len(asked):
                        links, scores = _largest(asked, vectors[at:stop], p.introduced)
                        yield _link_rows(part[asked], part[links].ravel(), scores.ravel(),
                                         np.arange(len(asked) + 1) * links.shape[1], True)
    return rows


def _introduce(p: GraphParams):
    """Compare the members of each group; rows arrive sorted by group."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            table = pa.Table.from_batches(([held] if held else []) + ([batch] if batch else []))
            if not table.num_rows:
                continue
            table = table.combine_chunks().to_batches()[0]
            center, part = table.column("center").to_numpy(), table.column("part").to_numpy()
            new = np.flatnonzero((np.diff(center) != 0) | (np.diff(part) != 0)) + 1
            begins = np.concatenate([[0], new])
            ends = np.append(new, len(center))
            if batch is not None:
                # The last group may go on in the next batch.
                held = table.slice(int(begins[-1]))
                begins, ends = begins[:-1], ends[:-1]
            ids, vectors = table.column("id").to_numpy(), _matrix(table.column("vector"))
            least = table.column("least").to_numpy()
            found, links, scores, sizes = [], [], [], []
            for a, b in zip(begins.tolist(), ends.tolist()):
                if b - a > 1:
                    link, score = _closest(ids[a:b], vectors[a:b], p.introduced)
                    # Only links better than the worst one that a vector has are news to it.
                    better = score > least[a:b, None]
                    some = better.any(axis=1)
                    found.append(ids[a:b][some])
                    links.append(link[better])
                    scores.append(score[better])
                    sizes.append(better.sum(axis=1)[some])
            if found:
                yield _link_rows(np.concatenate(found), np.concatenate(links), np.concatenate(scores),
                                 np.append(0, np.cumsum(np.concatenate(sizes))))
    return rows


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _keep_best(p: GraphParams):
    """Of all links gathered for a vector, keep the best ``degree`` different ones."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([sum(map(len, lists)) for lists in batch.column("scores")], np.int64)
            row = np.repeat(np.arange(batch.num_rows), sizes)
            links = batch.column("links").flatten().flatten().to_numpy()
            scores = batch.column("scores").flatten().flatten().to_numpy()
            order = np.lexsort((-scores, links, row))
            row, links, scores = row[order], links[order], scores[order]
            first = np.ones(len(row), bool)
            first[1:] = (row[1:] != row[:-1]) | (links[1:] != links[:-1])
            row, links, scores = row[first], links[first], scores[first]
            order = np.lexsort((links, -scores, row))
            row, links, scores = row[order], links[order], scores[order]
            begin = np.searchsorted(row, np.arange(batch.num_rows))
            kept = np.arange(len(row)) - begin[row] < p.degree
            ends = np.append(0, np.cumsum(np.bincount(row[kept], minlength=batch.num_rows)))
            yield _link_rows(batch.column("id").to_numpy(), links[kept], scores[kept], ends,
                             batch.column("entry").to_numpy(zero_copy_only=False))
    return rows


def _merged(found: DataFrame, p: GraphParams) -> DataFrame:
    lists = found.groupBy("id", "entry").agg(F.collect_list("links").alias("links"), F.collect_list("scores").alias("scores"))
    return lists.mapInArrow(_keep_best(p), _LINKS)


def neighbour_graph(nodes: DataFrame, dims: int, p: GraphParams, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Links from each of ``nodes`` (``id``, ``vector``, ``asked``) to the closest ones found.

    Only the first ``dims`` components give a vector its place in the first graph. Those
    that are ``asked``, as queries, are also linked to the largest products met there.
    Returns the links as rows ``(id, to)`` and the packed vectors.
    """
    coded = scratch.table(nodes.mapInArrow(_signs(p, dims), "id long, asked boolean, vector binary, codes array<long>"))
    place = ["order", "code", "id"]
    leaves = (coded.select("id", "asked", "vector", F.posexplode("codes").alias("order", "code"))
              .repartitionByRange(*place).sortWithinPartitions(*place).select("order", "id", "asked", "vector")
              .mapInArrow(_leaf_links(p), _LINKS))
    first = scratch.table(_merged(leaves, p))
    entries, graph = first.where("entry"), first.where("NOT entry")
    changed = 1.0
    while changed > p.settled:
        link = graph.select(F.col("id").alias("of"), F.explode("links").alias("to"))
        followers = link.groupBy("to").agg(F.ceil(F.count("of") / p.group).alias("parts"))
        # A vector that very many link to meets its followers in several groups.
        back = link.join(followers, "to").select(
            F.col("to").alias("center"), F.pmod(F.xxhash64("of"), "parts").alias("part"), F.col("of").alias("id"))
        own = graph.select(F.col("id").alias("center"), F.lit(0).cast("long").alias("part"),
                           F.explode(F.concat("links", F.array("id"))).alias("id"))
        full = F.size("scores") >= p.degree
        worst = graph.select("id", F.when(full, F.array_min("scores")).otherwise(float("-inf")).cast("float").alias("least"))
        groups = own.unionByName(back).distinct().join(coded.select("id", "vector").join(worst, "id"), "id")
        introduced = (groups.repartition("center", "part").sortWithinPartitions("center", "part")
                      .select("center", "part", "id", "vector", "least").mapInArrow(_introduce(p), _LINKS))
        better = scratch.table(_merged(introduced.unionByName(graph), p))
        fresh = F.size(F.array_except("links", F.coalesce("old", F.array().cast("array<long>"))))
        changed = (better.join(graph.select("id", F.col("links").alias("old")), "id", "left")
                   .agg(F.sum(fresh) / F.sum(F.size("links"))).first()[0]) or 0.0
        graph = better
    # A vector that nobody links to is reached from the ones that it finds closest.
    link = graph.select("id", F.explode("links").alias("to"))
    back = graph.select(F.explode(F.slice("links", 1, p.back)).alias("id"), F.col("id").alias("to"))
    start = entries.select("id", F.explode("links").alias("to"))
    return scratch.table(link.unionByName(back).unionByName(start).distinct()), coded.select("id", "vector")


def _score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Without the last component, which is padding, these are the products of the originals.
        query, vector = (_matrix(batch.column(name))[:, :-1] for name in ("query", "vector"))
        score = np.einsum("ij,ij->i", query, vector)
        yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("id"), pa.array(score)],
                                         ["query_id", "id", "score"])


def _walk(queries: DataFrame, graph: DataFrame, packed: DataFrame, p: GraphParams, scratch: Scratch) -> DataFrame:
    """The vectors that each query ends up with, ``(query_id, id)``, from its own place in the graph on."""
    asked = scratch.table(queries.join(packed, queries["node"] == packed["id"]).select(
        "query_id", "node", F.col("vector").alias("query")))
    beam = asked.select("query_id", F.col("node").alias("id"), F.lit(float("inf")).cast("float").alias("score"),
                        F.lit(True).alias("new"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    next_best = Window.partitionBy("query_id", "new").orderBy(F.desc("score"), "id")
    while beam.where("new").head(1):
        beam = scratch.table(beam.withColumn("now", F.col("new") & (F.row_number().over(next_best) <= p.expand)))
        step = (beam.where("now").join(graph, "id").select("query_id", F.col("to").alias("id")).distinct()
                .join(beam.select("query_id", "id"), ["query_id", "id"], "left_anti"))
        reached = (step.join(packed, "id").join(asked, "query_id").select("query_id", "id", "query", "vector")
                   .mapInArrow(_score_pairs, "query_id long, id long, score float").withColumn("new", F.lit(True)))
        beam = scratch.table(
            beam.select("query_id", "id", "score", (F.col("new") & ~F.col("now")).alias("new"))
            .unionByName(reached).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= p.beam).drop("rank"))
    return beam.select("query_id", "id")


def search_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                      vector_col: str = "embedding", params: GraphParams = GraphParams()) -> DataFrame:
    """About the k nearest rows, by largest inner product, for each query row.

    Queries are the rows of ``vectors`` where ``is_query`` holds; every other row is a
    candidate. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. All rows are in the graph:
    equal vectors share a place there and are told apart in the result.

    Null ids and vectors that are null, zero, of another length than most, or hold
    null or non-finite components take no part. Of rows that repeat an id only one counts.
    """
    p, scratch = params, Scratch(vectors.sparkSession)
    vector, finite = F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                             is_query.alias("is_query"))
              .where(F.col("id").isNotNull() & vector.isNotNull() & F.forall("vector", finite)
                     & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id"]))
    usable = scratch.table(usable.withColumn("norm", _product(vector, vector)))
    lengths = usable.groupBy(F.size("vector").alias("n")).agg(F.count("id").alias("rows"), F.max("norm").alias("norm"))
    most = lengths.orderBy(F.desc("rows"), "n").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    usable = usable.where(F.size("vector") == most["n"])

    # Equal vectors: the smallest id stands for all; more than k + 1 of them can't be results.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = usable.select("id", "vector", "norm").withColumn("nth", nth).where(F.col("nth") <= k + 1)
    copies = scratch.table(copies.withColumn("node", F.min("id").over(Window.partitionBy("vector"))))
    nodes = scratch.table(copies.where("nth = 1").select("id", "vector", "norm"))
    queries = usable.where("is_query").select(F.col("id").alias("query_id"), F.col("vector").alias("query"))
    queries = scratch.table(queries.join(nodes, F.col("query") == F.col("vector")).select(
        "query_id", "query", F.col("id").alias("node")))
    asked = queries.select(F.col("node").alias("id"), F.lit(True).alias("asked")).distinct()
    # One more component puts all vectors on a sphere, so that close ones have large products. It is counted
    # from the sphere's pole, which keeps it small for short vectors beside a very long one.
    height = F.sqrt(F.greatest(F.lit(0.0), most["norm"] - F.col("norm")))
    padding = F.col("norm") / (F.sqrt(F.lit(most["norm"])) + height)
    padded = nodes.join(asked, "id", "left").select(
        "id", F.coalesce("asked", F.lit(False)).alias("asked"),
        F.concat("vector", F.array(padding)).cast("array<float>").alias("vector"))
    graph, packed = neighbour_graph(padded, most["n"], p, scratch)
    reached = _walk(queries.select("query_id", "node"), graph, packed, p, scratch)
    scored = reached.join(nodes, "id").join(queries.select("query_id", "query"), "query_id").select(
        "query_id", F.col("id").alias("node"), _product(F.col("query"), vector).alias("score"))
    found = scored.join(copies.select("node", "id"), "node").where("id <> query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _product(a: Column, b: Column) -> Column:
    """Inner product in double precision."""
    terms = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)
