"""Token ids in compact files: adaptive context mixing drives a range coder.

A file row is a chunk of whole documents. Its ids are cut into blocks that are coded
side by side; each block starts with a fresh model and has a checksum, so a damaged
block is found and spoils no other.

The model mixes three predictions of the next id: the one that last followed the two
ids before (order 2), the one that last followed the id before (order 1), and counts
of all ids so far in ranges of 256 (order 0). Each gets a share of the interval that
grows while it is right.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm import words as W

BLOCK = 4096
CHUNK_IDS = 1 << 22

_TOTAL_BITS = 26
_TOTAL = 1 << _TOTAL_BITS
_CONTEXTS = 4096
# The largest shares that the guesses of order 2 and order 1 can earn.
_MOST = np.array([[_TOTAL // 4 * 3], [_TOTAL // 8]])
# After so many ids the running sums of the counts are renewed.
_RENEW = 32
_U = np.uint64


class _Model:
    """The adaptive model of many blocks at once; pairs of arrays hold orders 2 and 1."""

    def __init__(self, blocks: int, ranges: int):
        self.ranges, self.steps = ranges, 0
        # The id that last followed each context, for both orders and every block in one row.
        self.after = np.zeros(2 * blocks * _CONTEXTS, np.int32)
        self.first_context = np.arange(2 * blocks).reshape(2, -1) * _CONTEXTS
        # Counts of the id ranges, each beginning with 1. Their running sums are renewed every few ids.
        self.places = 1 << ranges.bit_length()
        self.counts = np.zeros((blocks, self.places), np.int32)
        self.counts[:, 1:ranges + 1] = 1
        self.first_range = np.arange(blocks) * self.places
        self.trust = np.full((2, blocks), _TOTAL >> 6)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def predict(self) -> None:
        if self.steps % _RENEW == 0:
            self.sums = np.cumsum(self.counts, axis=1, dtype=np.int64).ravel()
            self.total = self.ranges + self.steps
        self.steps += 1
        one = self.last * 40503
        self.context = self.first_context + (np.stack((one + self.before * 9973 + 7, one)) & _CONTEXTS - 1)
        self.guess = self.after.take(self.context)
        # The rest of the interval after both guesses belongs to the counted ranges.
        self.rest = self.trust[0] + self.trust[1]
        self.unit = (_TOTAL - self.rest) // (self.total * 256)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's share of the interval."""
        at = self.first_range + (ids >> 8)
        low = self.sums.take(at)
        n = self.sums.take(at + 1) - low
        second, first = ids == self.guess[1], ids == self.guess[0]
        start = np.where(second, self.trust[0], self.rest + (low * 256 + (ids & 255) * n) * self.unit)
        width = np.where(second, self.trust[1], n * self.unit)
        return np.where(first, 0, start), np.where(first, self.trust[0], width)

    def find(self, point: np.ndarray) -> np.ndarray:
        """The id whose share holds each point."""
        at = np.maximum(point - self.rest, 0) // self.unit
        count = np.minimum(at >> 8, self.total - 1)
        place, step = self.first_range, self.places >> 1
        while step:
            place = place + step * (self.sums.take(place + step) <= count)
            step >>= 1
        low = self.sums.take(place)
        within = np.minimum((at - low * 256) // (self.sums.take(place + 1) - low), 255)
        ids = (place - self.first_range) * 256 + within
        return np.where(point < self.trust[0], self.guess[0], np.where(point < self.rest, self.guess[1], ids))

    def learn(self, ids: np.ndarray) -> None:
        self.trust += np.where(ids == self.guess, (_MOST - self.trust) >> 4, -((self.trust - (_TOTAL >> 10)) >> 5))
        self.after[self.context] = ids
        self.counts.reshape(-1)[self.first_range + (ids >> 8) + 1] += 1
        self.before, self.last = self.last, ids


def _settled(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Blocks whose upper 16 bits are final; a range that gets too small is cut to make them so."""
    same = (low ^ (low + size)) < _U(1 << 48)
    small = ~same & (size < _U(1 << 32))
    size[small] = (_U(0) - low[small]) & _U((1 << 32) - 1)
    return np.flatnonzero(same | small)


def compress(ids: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Code blocks ``(blocks, BLOCK)``; returns all code words in a row and their number per block."""
    model, n = _Model(len(ids), ranges), len(ids)
    low, size = np.zeros(n, np.uint64), np.full(n, (1 << 64) - 1, np.uint64)
    out = np.zeros((n, 2 * ids.shape[1] + 4), np.uint16)
    words, first = out.reshape(-1), np.arange(n) * out.shape[1]
    end = first.copy()

    def put(blocks: np.ndarray) -> None:
        top = low[blocks]
        words[end[blocks]] = top >> _U(48)
        end[blocks] += 1
        low[blocks] = top << _U(16)
        size[blocks] <<= _U(16)

    for now in np.ascontiguousarray(ids.T):
        model.predict()
        start, width = model.interval(now)
        size >>= _U(_TOTAL_BITS)
        low += start.view(np.uint64) * size
        size *= width.view(np.uint64)
        while len(ready := _settled(low, size)):
            put(ready)
        model.learn(now)
    for _ in range(4):
        put(np.arange(n))
    used = end - first
    return out[np.arange(out.shape[1]) < used[:, None]], used


def decompress(words: np.ndarray, used: np.ndarray, length: int, ranges: int) -> np.ndarray:
    """The blocks that :func:`compress` has coded."""
    model, n = _Model(len(used), ranges), len(used)
    words = np.append(words, np.zeros(4, np.uint16))
    at = np.cumsum(used) - used
    low, size, code = np.zeros(n, np.uint64), np.full(n, (1 << 64) - 1, np.uint64), np.zeros(n, np.uint64)
    for _ in range(4):
        code = (code << _U(16)) | words[at]
        at += 1
    ids = np.zeros((length, n), np.int64)
    for step in range(length):
        model.predict()
        size >>= _U(_TOTAL_BITS)
        found = model.find(np.minimum((code - low) // size, _U(_TOTAL - 1)).view(np.int64))
        start, width = model.interval(found)
        low += start.view(np.uint64) * size
        size *= width.view(np.uint64)
        while len(ready := _settled(low, size)):
            code[ready] = (code[ready] << _U(16)) | words.take(at[ready], mode="clip")
            at[ready] += 1
            low[ready] <<= _U(16)
            size[ready] <<= _U(16)
        ids[step] = found
        model.learn(found)
    return np.ascontiguousarray(ids.T)


# Text is cut before white space. Pre-tokens never cross such a place unless the text
# has white space of other kinds, and then it is encoded in one piece.
_PIECE = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
_JOINS = re.compile(r"[ \n\t\r]+\S+")
_OTHER_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class _Encoder:
    """A tokenizer that remembers the ids of the pieces it has seen, up to ``remembered`` of them."""

    def __init__(self, content: str, remembered: int = 400_000):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        # Bytes of each token: a byte-level vocabulary writes every byte as one character.
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > self.remembered:
            self.known.clear()
        known = self.known
        pieces = [[text] if _OTHER_SPACE.search(text) else _PIECE.findall(text) for text in texts]
        new = list(set(chain.from_iterable(pieces)).difference(known))
        # Pieces that start with white space and end without it are encoded in a row, where each is a piece too.
        # A row whose tokens do not end where its pieces end is encoded piece by piece.
        joined = [piece for piece in new if _JOINS.fullmatch(piece)]
        rows = [joined[at:at + 1000] for at in range(0, len(joined), 1000)]
        texts_of_rows = ["".join(row) for row in rows]
        for row, found in zip(rows, self.tokenizer.encode_batch_fast(texts_of_rows, add_special_tokens=False)):
            ids = np.array(found.ids, np.int32)
            token_ends, piece_ends = np.cumsum(self.lengths[ids]), np.cumsum([len(piece.encode()) for piece in row])
            last = token_ends.searchsorted(piece_ends)
            if last[-1] + 1 == len(ids) and (token_ends[last] == piece_ends).all():
                ends = (4 * last + 4).tolist()
                known.update(zip(row, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
        alone = [piece for piece in new if piece not in known]
        for piece, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            known[piece] = np.array(found.ids, np.int32).tobytes()
        return [np.frombuffer(b"".join(map(known.__getitem__, text)), np.int32) for text in pieces]


@lru_cache(maxsize=1)
def _encoder(content: str) -> _Encoder:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(content)


_FILE = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("ranges", pa.int32()),
                   ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("checksums", pa.binary()),
                   ("used", pa.binary()), ("words", pa.binary())])
_FILE_DDL = ("part int, chunk int, n_ids long, ranges int, doc_ids binary, lengths binary, "
             "checksums binary, used binary, words binary")


def _blocks(ids: np.ndarray) -> np.ndarray:
    length = min(BLOCK, max(1, len(ids)))
    return np.append(ids, np.zeros(-len(ids) % length, np.int64)).reshape(-1, length)


def _checksums(blocks: np.ndarray) -> bytes:
    return np.array([zlib.crc32(row) for row in blocks.astype("<u4")], np.uint32).tobytes()


def _write(content: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk = _encoder(content), TaskContext.get().partitionId(), 0
        ranges = (max(encoder.tokenizer.get_vocab_size(), end_id + 1) + 255) // 256
        docs, lists, held = [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.concatenate(lists, dtype=np.int64)
            blocks = _blocks(ids)
            words, used = compress(blocks, ranges)
            row = (part, chunk, len(ids), ranges, np.array(docs, np.int64).tobytes(),
                   np.array([len(x) for x in lists], np.int64).tobytes(), _checksums(blocks),
                   used.tobytes(), words.tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _FILE.types)], schema=_FILE)

        for batch in (piece for whole in batches for piece in W.slices(whole, "text")):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc, ids in zip(batch.column("id").to_pylist(), encoder.encode(texts)):
                docs.append(doc)
                lists.append(np.append(ids, end_id))
                held += len(lists[-1])
                if held >= CHUNK_IDS:
                    yield packed()
                    docs, lists, held, chunk = [], [], 0, chunk + 1
        if docs:
            yield packed()
    return rows


def write_token_files(docs: DataFrame, path: str, tokenizer: str = "byte_bpe_50k.json", end_id: int = 0,
                      text_col: str = "text", id_col: str = "doc_id") -> None:
    """Encode every whole text and write its ids, then ``end_id``, in ascending order of document ids.

    ``path`` is a new folder. A null text is empty; rows with a null id are left out,
    and rows that repeat an id stand next to each other. ``tokenizer`` is a tokenizer
    file; a bare name is looked up in the folder of ``TOKENIZER_DIR``.
    """
    if not os.path.dirname(tokenizer):
        tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    (texts.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_write(content, end_id), _FILE_DDL).write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            used = np.frombuffer(row["used"], np.int64)
            length = min(BLOCK, row["n_ids"])
            blocks = decompress(np.frombuffer(row["words"], np.uint16), used, length, row["ranges"])
            if _checksums(blocks) != row["checksums"]:
                raise ValueError(f"part {row['part']}, chunk {row['chunk']}: a block does not match its checksum")
            ids = pa.py_buffer(blocks.astype("<u4").tobytes())
            lengths = np.frombuffer(row["lengths"], np.int64)
            ends = np.append(0, np.cumsum(lengths))
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(row["doc_ids"], np.int64)), pa.array(row["first"] + ends[:-1]), pa.array(lengths),
                 pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((4 * ends).astype(np.int32).tobytes()), ids])],
                ["id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents from token files: id, ``start`` (ids of all documents before), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included. A block
    that does not match its checksum is an error.
    """
    files = spark.read.schema(_FILE_DDL).parquet(path)
    before = Window.orderBy("part", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each chunk of millions of ids.
    starts = files.select("part", "chunk", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    return (files.join(starts, ["part", "chunk"])
            .mapInArrow(_read, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col))
