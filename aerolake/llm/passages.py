"""Removal of passages that repeat across documents, by exact counting of word windows.

Each window belongs to the bucket of its minimiser: the smallest hash among the short
word groups inside it. Consecutive windows with the same minimiser overlap in all but
one word, so they travel to their bucket as one packed string. Equal windows have equal
minimisers, so those that occur once in the corpus need not travel at all. The windows
of a very frequent minimiser are dealt over several buckets by their own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.scratch import Scratch

_LAST_ID = (1 << 63) - 1


@dataclass(frozen=True)
class PassageParams:
    """Words of a window and of the groups that minimisers are chosen from.

    A bucket is worked on by one task. There are at least ``buckets`` of them (by default
    four for each shuffle partition of the session), and more when the corpus has over
    ``bucket_windows`` windows for each. About ``together`` windows with the same
    minimiser share a bucket; more are spread.
    """

    window: int = 20
    minimiser: int = 8
    buckets: int | None = None
    bucket_windows: int = 1_000_000
    together: int = 50_000


@dataclass
class Windows:
    """Word windows with their place: document id, hash of its text, first word."""

    hashes: np.ndarray
    doc: np.ndarray
    text_key: np.ndarray
    start: np.ndarray

    def repeated(self, content: Callable[[int], bytes]) -> np.ndarray:
        """Which windows have an equal one at an earlier place.

        Windows are sorted by hash and then by place. Among equal hashes the words
        themselves decide, so a hash collision never removes anything. A repeated row
        (same id and text) is the same place, not an earlier one.
        """
        order = np.argsort(self.hashes)
        h = self.hashes[order]
        same = np.zeros(len(h) + 1, bool)
        same[1:-1] = h[1:] == h[:-1]
        suspects = order[same[1:] | same[:-1]]
        keys = (self.start, self.text_key, self.doc, self.hashes)
        suspects = suspects[np.lexsort([key[suspects] for key in keys])]
        found = np.zeros(len(h), bool)
        first: dict[bytes, int] = {}
        current = None
        for i, h_i in zip(suspects.tolist(), self.hashes[suspects].tolist()):
            if h_i != current:
                first, current = {}, h_i
            found[i] = first.setdefault(content(i), i) != i
        # A window of a repeated row shares its place, and its fate, with the one before.
        tied = np.logical_and.reduce([key[suspects[1:]] == key[suspects[:-1]] for key in keys])
        for at in np.flatnonzero(tied):
            found[suspects[at + 1]] = found[suspects[at]]
        return found


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run in which consecutive rows continue each other."""
    if not len(keys[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    begin = np.flatnonzero(new)
    return begin, np.append(begin[1:], len(new))


def _single_spaced(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The words joined by one space, and where each begins (one more at the end)."""
    at = np.append(0, np.cumsum(end - start + 1))
    source = np.arange(at[-1]) + np.repeat(start - at[:-1], end - start + 1)
    text = np.append(data, np.uint8(0x20))[source]
    text[at[1:] - 1] = 0x20
    return text.tobytes(), at


class _Slice:
    """The words of a slice of texts, and its complete windows with their minimisers."""

    def __init__(self, batch: pa.RecordBatch, p: PassageParams):
        offsets, self.data = W.binary_buffers(batch.column("text"))
        self.start, self.end, self.first = W.word_spans(offsets, self.data)
        row = np.repeat(np.arange(batch.num_rows), np.diff(self.first))
        at = np.flatnonzero(row[:max(0, len(row) - p.window + 1)] == row[p.window - 1:])
        self.at, self.row = at, row[at]
        self.hashes = W.word_hashes(self.data, self.start, self.end)
        self.groups = least = W.window_hashes(self.hashes, p.minimiser)
        # Minima over 1, 2, 4, ... groups, then over all groups of a window.
        width, groups = 1, p.window - p.minimiser + 1
        while 2 * width <= groups:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < groups:
            least = np.minimum(least[:width - groups], least[groups - width:])
        self.minimiser = least[at]


def _minimisers(p: PassageParams):
    """The distinct minimisers of each text, with the times their word group occurs in its slice.

    ``windows`` counts the windows of the text that have the minimiser.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in W.slices(whole, "text")):
            s = _Slice(batch, p)
            begin, stop = _runs(s.row, s.minimiser)
            row, value = s.row[begin], s.minimiser[begin]
            order = np.lexsort((value, row))
            row, value = row[order], value[order]
            total = np.append(0, np.cumsum((stop - begin)[order]))
            begin, stop = _runs(row, value)
            windows = total[stop] - total[begin]
            row, value = pa.array(row[begin]), value[begin]
            groups, times = np.unique(s.groups, return_counts=True)
            n = times[np.searchsorted(groups, value)] if len(value) else value
            yield pa.RecordBatch.from_arrays(
                [pa.array(value.view(np.int64)), batch.column("id").take(row), batch.column("text_key").take(row),
                 pa.array(n.astype(np.int32)), pa.array(windows.astype(np.int32))],
                ["minimiser", "id", "text_key", "n", "windows"])
    return rows


_PLACE = np.dtype([("doc", "<i8"), ("text_key", "<i4"), ("start", "<i4"), ("n", "<i4")])
_PACKED = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("places", pa.binary()),
                     ("size", pa.int64()), ("content", pa.binary())])


def _parts(least: np.ndarray, frequent: pa.StructArray) -> np.ndarray:
    """Over how many buckets the windows of each minimiser are spread."""
    parts = np.ones(len(least), np.uint64)
    if len(frequent):
        keys, first = np.unique(frequent.field("minimiser").to_numpy().view(np.uint64), return_index=True)
        at = np.minimum(np.searchsorted(keys, least), len(keys) - 1)
        found = keys[at] == least
        parts[found] = frequent.field("parts").to_numpy()[first][at[found]]
    return parts


def _pack(p: PassageParams, buckets: int):
    """Send each run of windows to its bucket, packed with others from the same slice of text.

    Windows that repeat within the slice are settled here: only their places travel,
    so a passage found in very many documents arrives once from each slice.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in W.slices(whole, "text", 4 * W.SLICE_BYTES)):
            s = _Slice(batch, p)
            shared = np.isin(s.minimiser, batch.column("minimisers").flatten().to_numpy().view(np.uint64))
            at, row, least = s.at[shared], s.row[shared], s.minimiser[shared]
            if not len(at):
                continue
            text, begins = _single_spaced(s.data, s.start, s.end)
            doc = batch.column("id").to_numpy()[row]
            key = batch.column("text_key").to_numpy()[row]
            windows = Windows(W.window_hashes(s.hashes, p.window)[at], doc, key, at - s.first[row])
            known = windows.repeated(lambda i: text[begins[at[i]]:begins[at[i] + p.window]])

            part = windows.hashes % _parts(least, batch.column("frequent").flatten())
            # Settled places need no company, so each slice sends its own to some one bucket.
            least[known], part[known] = np.bitwise_xor.reduce(windows.hashes), 0
            first, stop = _runs(at - np.arange(len(at)), row, least, part, known)
            bucket = ((W.mix(least[first]) + part[first]) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((known[first], bucket))
            first, stop, bucket = first[order], stop[order], bucket[order]
            places = np.empty(len(first), _PLACE)
            places["doc"], places["text_key"] = doc[first], key[first]
            places["start"], places["n"] = windows.start[first], stop - first
            low, high = begins[at[first]], begins[at[stop - 1] + p.window]
            out = []
            for a, b in zip(*_runs(bucket, known[first])):
                settled = bool(known[first[a]])
                content = b"" if settled else b"".join(
                    text[x:y] for x, y in zip(low[a:b].tolist(), high[a:b].tolist()))
                out.append((int(bucket[a]), settled, places[a:b].tobytes(), len(content),
                            pa.compress(content, "zstd", asbytes=True)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), _PACKED.types)], schema=_PACKED)
    return rows


def _ranges(doc: np.ndarray, key: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.Table:
    return pa.table({"id": doc, "text_key": key, "start": start.astype(np.int32), "n": n.astype(np.int32)})


def _count(p: PassageParams):
    """Find the repeated windows of one bucket, as runs of consecutive windows."""
    def rows(bucket: pa.Table) -> pa.Table:
        found, hashes, places, spots, contents = [], [], [], [], []
        for _, known, place, size, content in zip(*(c.to_pylist() for c in bucket.columns)):
            place = np.frombuffer(place, _PLACE)
            if known:
                found.append(_ranges(*(place[name] for name in _PLACE.names)))
                continue
            text = pa.decompress(content, size, "zstd", asbytes=True)
            data = np.frombuffer(text, np.uint8)
            begin, end, _ = W.word_spans(np.array([0, len(data)]), data)
            n = place["n"].astype(np.int64)
            offset = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
            # A packed string of n windows has n + window - 1 words.
            words = n + p.window - 1
            window = np.repeat(np.cumsum(words) - words, n) + offset
            hashes.append(W.window_hashes(W.word_hashes(data, begin, end), p.window)[window])
            place = np.repeat(place, n)
            place["start"] += offset.astype(np.int32)
            places.append(place)
            spots.append(np.stack([np.full(len(window), len(contents)), begin[window], end[window + p.window - 1]]))
            contents.append(text)
        if hashes:
            place = np.concatenate(places)
            blob, low, high = np.concatenate(spots, axis=1)
            windows = Windows(np.concatenate(hashes), place["doc"], place["text_key"], place["start"])
            place = place[windows.repeated(lambda i: contents[blob[i]][low[i]:high[i]])]
            a, b = _runs(place["doc"], place["text_key"], place["start"] - np.arange(len(place)))
            found.append(_ranges(place["doc"][a], place["text_key"][a], place["start"][a], b - a))
        return pa.concat_tables(found)
    return rows


def _cut_words(p: PassageParams):
    """Take out the words under repeated windows, with the white space after each."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in W.slices(whole, "text")):
            offsets, data = W.binary_buffers(batch.column("text"))
            start, end, first = W.word_spans(offsets, data)
            removed = np.zeros(len(start) + 1, np.int64)
            ranges = batch.column("ranges")
            if ranges.null_count < len(ranges):
                parents = np.repeat(first[:-1], ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                flat = ranges.flatten()
                low = parents + flat.field("start").to_numpy()
                np.add.at(removed, low, 1)
                np.add.at(removed, low + flat.field("n").to_numpy() + p.window - 1, -1)
            removed = np.cumsum(removed[:-1]) > 0
            # A word's white space ends where the next word of the row, or the row, does.
            follows = np.minimum(np.append(start[1:], len(data)), offsets[1:][np.repeat(np.arange(len(first) - 1), np.diff(first))])
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, start[removed], 1)
            np.add.at(change, follows[removed], -1)
            keep = np.cumsum(change[:-1]) == 0
            ends = np.append(0, np.cumsum(keep))[offsets]
            kept = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32).tobytes()),
                                               pa.py_buffer(data[keep].tobytes()))
            n_removed = np.diff(np.append(0, np.cumsum(removed))[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), kept, pa.array(np.diff(first)), pa.array(n_removed)],
                ["row", "kept_text", "n_words", "n_removed"])
    return rows


def _packed_windows(rows: DataFrame, p: PassageParams, buckets: int) -> DataFrame:
    """The windows that may repeat, packed for ``buckets`` or more, from ``rows`` (``id``, ``text_key``, ``text``)."""
    led = Scratch(rows.sparkSession).table(rows.select("id", "text_key", "text").mapInArrow(
        _minimisers(p), "minimiser long, id long, text_key int, n int, windows int"))
    windows = led.agg(F.sum("windows")).first()[0] or 0
    buckets = max(buckets, -(-windows // p.bucket_windows))
    shared = (led.groupBy("minimiser").agg(F.sum("n").alias("n"), F.ceil(F.sum("windows") / p.together).alias("parts"))
              .where("n > 1").select("minimiser", "parts"))
    frequent = F.when(F.col("parts") > 1, F.struct("minimiser", "parts"))
    shared = led.join(shared, "minimiser").groupBy("id", "text_key").agg(
        F.collect_set("minimiser").alias("minimisers"), F.collect_set(frequent).alias("frequent"))
    return rows.join(shared, ["id", "text_key"], "left").where("minimisers IS NOT NULL").mapInArrow(
        _pack(p, buckets), "bucket int, known boolean, places binary, size long, content binary")


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                             params: PassageParams = PassageParams()) -> DataFrame:
    """Remove every word covered by a word window that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further left in the same one;
    windows are judged on the input. Returns the input rows with ``text_col``
    replaced by what is left (kept words with the white space after them; a text
    that loses nothing is unchanged, a null one stays null), and the columns
    ``n_words`` and ``n_removed``, which replace input columns of these names.

    Texts shorter than a window lose nothing. Of different texts under one id one
    counts as earlier; rows that repeat both id and text are treated alike, and a
    null id comes after all others.
    """
    p = params
    spark = docs.sparkSession
    buckets = p.buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    others = F.struct(*[F.col(f"`{c}`") for c in columns if c != text_col], F.col(text_col).isNull().alias("_null_text"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
                       F.hash(text_col).alias("text_key"), F.col(text_col).alias("text"), others.alias("row"))

    repeated = (_packed_windows(rows, p, buckets).groupBy("bucket").applyInArrow(_count(p), "id long, text_key int, start int, n int")
                .groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "n")).alias("ranges")))

    cut = rows.join(repeated, ["id", "text_key"], "left").select("row", "text", "ranges")
    kept = cut.mapInArrow(_cut_words(p), f"row {rows.schema['row'].dataType.simpleString()}, "
                                         "kept_text string, n_words long, n_removed long")
    text = F.when(~F.col("row._null_text"), F.col("kept_text"))
    return kept.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in columns],
                       "n_words", "n_removed")
