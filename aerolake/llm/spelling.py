"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

Every word gets an end mark and is rotated. In the sorted list of all rotations, words
that differ in one replaced character stand in one range: their rotations that end on
that character share everything before it. The rotation of a word that lacks the
character stands at the start of the same range. So one scan over the ranges finds
all neighbours, and a range holds at most one word more than there are characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.scratch import Scratch
from aerolake.llm.words import mix

SLICE_CHARACTERS = 1 << 18

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_END = 0x110000  # above every code point
_ROTATIONS = "start long, start2 long, id long, n long, cut boolean, counts boolean"


def lower_latin(text: Column) -> Column:
    """Make A-Z lower-case and leave every other character alone."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def letter_runs(docs: DataFrame, letters: str = "[A-Za-z\u00C0-\u00FF]+", id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Each word of each document, one row per occurrence: the document's id and ``word``.

    A word is a match of ``letters`` in the whole text, with A-Z in lower case. Null
    and empty texts have none.
    """
    found = F.regexp_extract_all(F.col(text_col), F.lit(letters), F.lit(0))
    return docs.select(F.col(id_col), F.explode(found).alias("word")).select(id_col, lower_latin(F.col("word")).alias("word"))


def word_counts(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """How often each word occurs, as ``(word, n)``.

    Words of fewer than ``min_length`` characters are left out, since too many of them
    are one character apart by chance, and so are those with fewer than ``min_count`` occurrences.
    """
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def document_spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among all words of the documents' texts."""
    return spelling_variants(word_counts(letter_runs(docs)))


def _prefixes(codes: np.ndarray, start: np.ndarray, length: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit fingerprint of each run of ``length`` characters from ``start`` on."""
    def powers(b: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(codes), b, np.uint64)]), dtype=np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(base)) * powers(base)[:-1], out=sums[1:])
    return mix((sums[start + length] - sums[start]) * powers(pow(base, -1, 1 << 64))[start] + length.astype(np.uint64))


def _rotations_of(words: list[str], ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """All rotations of some words, each as the fingerprint of its part that neighbours share.

    A word of m characters has m rotations that leave out their last character, ``cut``,
    and m + 1 whole ones for words that have one character more. In a run of equal
    characters it makes no difference which one is left out, so only the first ``counts``.
    """
    size = np.array([len(w) for w in words], np.int64)
    text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    # Each word stands twice with its end mark, so that every rotation is a run of characters.
    turn = size + 1
    at = np.concatenate([[0], np.cumsum(2 * turn)])[:-1]
    row = np.repeat(np.arange(len(words)), turn)
    place = np.arange(turn.sum()) - np.repeat(np.cumsum(turn) - turn, turn)
    marked = np.full(turn.sum(), _END, np.int64)
    marked[place < size[row]] = text
    codes = np.empty(2 * len(marked), np.int64)
    codes[at[row] + place] = marked
    codes[at[row] + turn[row] + place] = marked
    # A rotation from ``place`` on ends on the character before it; that of place 0 ends on the mark.
    before = codes[at[row] + np.where(place > 0, place - 1, size[row])]
    earlier = np.where(place > 1, codes[at[row] + np.maximum(place - 2, 0)], -1)
    cut = place > 0
    start = np.concatenate([at[row][cut] + place[cut], at[row] + place])
    length = np.concatenate([size[row][cut], turn[row]])
    of = np.concatenate([row[cut], row])
    first, second = (_prefixes(codes, start, length, base).view(np.int64) for base in _BASES)
    is_cut = np.arange(len(of)) < cut.sum()
    once = np.concatenate([before[cut] != earlier[cut], np.zeros(len(row), bool)])
    return pa.RecordBatch.from_arrays(
        [pa.array(first), pa.array(second), pa.array(ids[of]), pa.array(counts[of]), pa.array(is_cut), pa.array(once)],
        ["start", "start2", "id", "n", "cut", "counts"])


def _rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        ids, counts = (batch.column(c).to_numpy() for c in ("id", "n"))
        ends = np.cumsum([len(w) for w in words])
        start = 0
        while start < len(words):
            done = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, done + SLICE_CHARACTERS, side="right")), start + 1)
            yield _rotations_of(words[start:stop], ids[start:stop], counts[start:stop])
            start = stop


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """The end of each word's chain of forms, ``(id, root)``; every step doubles the length followed."""
    paths = scratch.table(forms.select("id", F.col("form").alias("root")))
    while True:
        further = paths.select(F.col("id").alias("root"), F.col("root").alias("next"))
        longer = scratch.table(paths.join(further, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not longer.where("moved").head(1):
            return longer.select("id", "root")
        paths = longer.select("id", "root")


def spelling_variants(words: DataFrame, ratio: int = 10, word_col: str = "word", count_col: str = "n") -> DataFrame:
    """The neighbours of each word, and the common word that a rare one is likely to stand for.

    ``words`` has one row for each distinct word with its count. Returns ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n``: ``n_near`` counts the words that
    differ by exactly one inserted, deleted or replaced character. ``form`` is the most
    frequent of them (ties: the first in code-point order) if it occurs at least
    ``ratio`` times as often as the word, else null. ``root`` is the last word that the
    chain of forms leads to, or the word itself. Null words are left out; an empty word
    is a word like any other. Words of any length take time and memory in proportion
    to their length.
    """
    if ratio < 2:
        raise ValueError("with a ratio below 2 forms could lead in a circle")
    scratch = Scratch(words.sparkSession)
    # Ids rise with the words' order, so the smaller id settles ties without the text.
    listed = scratch.table(
        words.select(F.col(word_col).alias("word"), F.col(count_col).cast("long").alias("n")).where("word IS NOT NULL")
        .orderBy("word").withColumn("id", F.monotonically_increasing_id()))
    same_start = Window.partitionBy("start", "start2")
    ranked = same_start.orderBy(F.desc("n"), "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.struct("n", (-F.col("id")).alias("minus_id"))
    met = (listed.select("word", "id", "n").mapInArrow(_rotate, _ROTATIONS)
           .withColumn("first", F.first(best).over(ranked)).withColumn("second", F.nth_value(best, 2).over(ranked))
           .withColumn("cuts", F.sum(F.col("cut").cast("long")).over(same_start))
           .withColumn("longer", F.sum(F.col("counts").cast("long")).over(same_start))
           .withColumn("others", F.count("id").over(same_start) - F.sum(F.col("cut").cast("long")).over(same_start))
           .where("second IS NOT NULL"))
    # Words that end up in one range through a cut differ by a replacement; the whole one there is one shorter.
    shorter = F.when(F.col("counts"), F.col("others")).otherwise(0)
    near = F.when(F.col("cut"), F.col("cuts") - 1 + shorter).otherwise(F.col("longer"))
    other = F.when(F.col("first.minus_id") == -F.col("id"), F.col("second")).otherwise(F.col("first"))
    found = scratch.table(met.groupBy("id").agg(F.sum(near).alias("n_near"), F.max(other).alias("best")))
    forms = found.join(listed.select("id", "n"), "id").where(F.col("best.n") >= ratio * F.col("n")).select(
        "id", (-F.col("best.minus_id")).alias("form"), F.col("best.n").alias("form_n"))
    forms = scratch.table(forms)
    named = listed.select(F.col("id").alias("of"), F.col("word").alias("text"))
    chained = (forms.join(_roots(forms, scratch), "id")
               .join(named.withColumnsRenamed({"of": "form", "text": "form_word"}), "form")
               .join(named.withColumnsRenamed({"of": "root", "text": "root_word"}), "root")
               .select("id", "form_word", "root_word", "form_n"))
    return (listed.join(found.select("id", "n_near"), "id", "left").join(chained, "id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
