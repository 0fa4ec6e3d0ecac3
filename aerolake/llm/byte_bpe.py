"""Byte-level BPE over whole texts: overlapping chunks, stitched at shared boundaries.

Texts longer than one chunk are cut into overlapping chunks that are split into
pre-tokens in parallel. Two neighbouring chunks agree from the first boundary that
both find in their overlap, since a match of the split pattern depends only on the
text after its start. The pieces between such boundaries are encoded separately.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.scratch import Scratch

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match looks further than this past its own end, so a boundary that close to
# the end of a chunk could differ in the whole text.
_LOOKAHEAD = 3


@dataclass(frozen=True)
class ChunkParams:
    """Chunk length and overlap in characters."""

    chunk: int = 50_000
    overlap: int = 1_000


class Vocabulary:
    """A rank file, read once where the job starts and sent to the tasks with their code.

    ``path`` is a file of base64 tokens and ranks; a bare file name is looked up in
    the folder of the environment variable ``TOKENIZER_DIR``.
    """

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        if not os.path.dirname(path):
            path = os.path.join(os.environ["TOKENIZER_DIR"], path)
        with open(path, "rb") as file:
            self.content = file.read()
        self.pattern = pattern

    def encoding(self) -> tiktoken.Encoding:
        return _encoding(self.content, self.pattern)


@lru_cache(maxsize=2)
def _encoding(content: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _int_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32, copy=False)))


def _encode(vocabulary: Vocabulary) -> Callable:
    """Replace column ``text`` by the token ids of each text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoding().encode_to_numpy
        for batch in (part for whole in batches for part in W.slices(whole, "text")):
            ids = [encode(text.as_py() or "", disallowed_special=()).astype(np.int32)
                   for text in batch.column("text")]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), _int_lists(ids)],
                                             [*names, "ids"])
    return rows


def _cut(p: ChunkParams) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = text.as_py()
                starts = range(0, len(text), p.chunk)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(starts), pa.int64()), pa.array(starts, pa.int64()),
                     pa.array([s + p.chunk + p.overlap >= len(text) for s in starts]),
                     pa.array([text[s:s + p.chunk + p.overlap] for s in starts])],
                    ["row", "start", "last", "text"])
    return rows


def _boundaries(p: ChunkParams, pattern: str) -> Callable:
    """Where pre-tokens end in the part that a chunk shares with the one before and after it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in batches:
            heads, tails = [], []
            for start, last, text in zip(*(batch.column(n).to_pylist() for n in ("start", "last", "text"))):
                ends = np.fromiter((m.end() for m in split.finditer(text)), np.int64)
                ends = ends[ends <= len(text) - (0 if last else _LOOKAHEAD)]
                heads.append((np.append(0, ends[ends < p.overlap]) + start).astype(np.int32))
                tails.append((ends[ends >= p.chunk] + start).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, _int_lists(heads), _int_lists(tails)],
                                             [*batch.schema.names, "head", "tail"])
    return rows


def _pieces(long: DataFrame, pattern: str, p: ChunkParams, scratch: Scratch) -> DataFrame:
    """Cut long texts ``(row, text)`` into pieces ``(row, start, text)`` that encode separately.

    A text with a pre-token longer than an overlap has chunks that share no
    boundary; it stays whole.
    """
    chunks = (long.mapInArrow(_cut(p), "row long, start long, last boolean, text string")
              .repartition("row", "start")
              .mapInArrow(_boundaries(p, pattern), "row long, start long, last boolean, text string, "
                                                   "head array<int>, tail array<int>"))
    in_text = Window.partitionBy("row").orderBy("start")
    meets = F.array_min(F.array_intersect("head", F.lag("tail").over(in_text))).cast("long")
    cut = F.when(F.col("start") == 0, F.lit(0)).otherwise(meets)
    chunks = (chunks.withColumn("begin", cut)
              .withColumn("end", F.lead("begin").over(in_text))
              .withColumn("whole", F.max(F.col("begin").isNull()).over(Window.partitionBy("row"))))
    chunks = scratch.table(chunks.select("row", "start", "begin", "end", "whole", "text"))
    own = F.substring("text", F.lit(1), F.lit(p.chunk))
    whole = (chunks.where("whole").groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct("start", own.alias("text")))).alias("parts"))
             .select("row", F.lit(0).cast("long").alias("start"), F.array_join("parts.text", "").alias("text")))
    to = F.coalesce(F.col("end") - F.col("begin"), F.length("text").cast("long"))
    piece = F.substring("text", (F.col("begin") - F.col("start") + 1).cast("int"), to.cast("int"))
    return chunks.where("NOT whole").select("row", "start", piece.alias("text")).unionByName(whole)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                 id_col: str = "doc_id", params: ChunkParams = ChunkParams()) -> DataFrame:
    """Token ids of every whole text, as rows ``(id_col, ids)``; a null text has no ids.

    One row comes back for each input row, also for repeated and null ids.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > params.chunk, F.lit(False))
    id_type = texts.schema["id"].dataType.simpleString()
    short = texts.where(~is_long).mapInArrow(_encode(vocabulary), f"id {id_type}, ids array<int>")

    scratch = Scratch(docs.sparkSession)
    # The row number is stored with the text, so every later step sees the same one.
    long = scratch.table(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()))
    pieces = _pieces(long.select("row", "text"), vocabulary.pattern, params, scratch)
    encoded = pieces.repartition("row", "start").mapInArrow(
        _encode(vocabulary), "row long, start long, ids array<int>")
    stitched = encoded.groupBy("row").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("start", "ids"))).getField("ids")).alias("ids"))
    stitched = long.select("id", "row").join(stitched, "row").select("id", "ids")
    return short.unionByName(stitched).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids",
               name: str = "decoded") -> DataFrame:
    """Add the raw bytes that each row's token ids stand for; null ids give no bytes.

    A column called ``name`` is replaced. The bytes are those of the tokens in
    order, so a cut inside a multi-byte character survives.
    """
    columns = [c for c in encoded.columns if c != name]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in encoded.select(*columns).schema.fields)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = vocabulary.encoding().decode_bytes
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [decode(ids.values.to_numpy().tolist()) if ids.is_valid else b""
                         for ids in batch.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                                 [*batch.schema.names, name])

    return encoded.select(*columns).mapInArrow(rows, f"{schema}, `{name}` binary")
