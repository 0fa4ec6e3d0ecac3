"""Quality of documents by a factorisation machine over words, structure and metadata."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.sampling import collect_texts, labelled_sample


@dataclass(frozen=True)
class QualityParams:
    """``documents_per_label`` and ``bytes_per_label`` bound the labelled texts that the model is fitted on."""

    documents_per_label: int = 2_000
    bytes_per_label: int = 32 << 20
    buckets: int = 1 << 16
    factors: int = 4
    steps: int = 60
    decay: float = 1e-4
    seed: int = 3


# Shares of a text's bytes that are measured: each class by the bytes it holds.
_CLASSES = np.zeros((256, 8), np.float32)
for _i, _held in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits, ".,;:'\"()-",
                            "!?", "#$%&*@^~+=<>|\\/_[]{}`", " \t", "\n")):
    _CLASSES[list(_held.encode()), _i] = 1
STRUCTURE = _CLASSES.shape[1] + 8


@dataclass
class _Rows:
    """Sparse features of documents: row, feature and value, sorted by row; every row has some."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    first: np.ndarray


def _features(batch: pa.RecordBatch, metadata: Sequence[str], buckets: int) -> _Rows:
    """Hashed words with length-normalised counts, then structure statistics and metadata.

    Structure: shares of eight byte classes and of bytes outside ASCII, log length,
    log words, mean word length, share of distinct words, of the most frequent one
    and of words that repeat the one before, and words per line. Metadata columns enter as logarithms, null as 0.
    """
    offsets, data = W.binary_buffers(batch.column("text"))
    start, end, first = W.word_spans(offsets, data)
    rows, size, words = batch.num_rows, np.diff(offsets), np.diff(first)
    owner = np.repeat(np.arange(rows), words)
    bucket = (W.word_hashes(data, start, end) % np.uint64(buckets)).astype(np.int64)
    again = (np.diff(bucket, prepend=-1) == 0) & (np.diff(owner, prepend=-1) == 0)
    pair, count = np.unique(owner * buckets + bucket, return_counts=True)
    row, feature = pair // buckets, pair % buckets
    norm = np.sqrt(np.bincount(row, count.astype(np.float64) ** 2, rows))
    begins = np.searchsorted(row, np.arange(rows + 1))
    most = np.maximum.reduceat(np.append(count, 0), begins[:-1]) * (words > 0)

    of_byte = np.repeat(np.arange(rows) * 256, size) + data
    bytes_ = np.bincount(of_byte, minlength=256 * rows).reshape(rows, 256)
    per_byte, per_word = np.maximum(size, 1), np.maximum(words, 1)
    dense = np.column_stack([
        bytes_ @ _CLASSES / per_byte[:, None] * 4, bytes_[:, 128:].sum(axis=1) / per_byte * 4,
        np.log1p(size) / 8, np.log1p(words) / 6, np.minimum((end - start).sum() and
        np.bincount(owner, end - start, rows) / per_word, 30) / 6,
        np.diff(begins) / per_word, most / per_word * 4, np.bincount(owner[again], minlength=rows) / per_word * 4,
        np.log1p(words / (1 + bytes_[:, 10])) / 4,
        *(np.log1p(np.maximum(np.nan_to_num(batch.column(c).cast(pa.float64()).fill_null(0).to_numpy()), 0)) / 8
          for c in metadata)])
    width = dense.shape[1]
    row = np.concatenate([row, np.repeat(np.arange(rows), width)])
    feature = np.concatenate([feature, np.tile(buckets + np.arange(width), rows)])
    value = np.concatenate([count / norm[pair // buckets], dense.ravel()])
    order = np.argsort(row, kind="stable")
    row = row[order]
    return _Rows(row, feature[order], value[order].astype(np.float32), np.searchsorted(row, np.arange(rows)))


class FactorisationMachine:
    """A linear score plus low-rank weights for every pair of features."""

    def __init__(self, features: int, p: QualityParams):
        self.bias = np.zeros(1)
        self.linear = np.zeros(features)
        self.factors = np.random.default_rng(p.seed).normal(0, 0.02, (features, p.factors))

    def score(self, x: _Rows) -> tuple[np.ndarray, np.ndarray]:
        """Probability of label 1, and the factor sums of each row.

        All pairwise terms together are half the squared sum less the sum of squares,
        factor by factor, so the cost is linear in the features of a row.
        """
        scaled = self.factors[x.feature] * x.value[:, None]
        sums = np.add.reduceat(scaled, x.first, axis=0)
        squares = np.add.reduceat(scaled ** 2, x.first, axis=0)
        line = np.add.reduceat(self.linear[x.feature] * x.value, x.first)
        total = self.bias + line + 0.5 * (sums ** 2 - squares).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30))), sums

    def fit(self, x: _Rows, label: np.ndarray, weight: np.ndarray, steps: int,
            decay: float) -> None:
        """Gradient steps with per-weight rates on the weighted logistic loss."""
        state = [(w, np.zeros_like(w), np.zeros_like(w)) for w in (self.bias, self.linear, self.factors)]
        n = len(self.linear)
        for step in range(1, steps + 1):
            found, sums = self.score(x)
            miss = (found - label) * weight / weight.sum()
            pull = miss[x.row] * x.value
            pairs = pull[:, None] * (sums[x.row] - self.factors[x.feature] * x.value[:, None])
            slopes = (miss.sum(keepdims=True), np.bincount(x.feature, pull, n),
                      np.column_stack([np.bincount(x.feature, pairs[:, k], n) for k in range(pairs.shape[1])]))
            for (w, mean, square), slope in zip(state, slopes):
                slope = slope + decay * w
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                w -= 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", text_col: str = "text",
                  id_col: str = "doc_id", metadata: Sequence[str] = ("n_chars",),
                  params: QualityParams = QualityParams()) -> DataFrame:
    """Probability that each document has label 1, learned from ``labels`` by document id.

    Returns the id and ``score`` for every input row, null and empty texts included.
    ``labels`` holds ids and 0/1 labels; null labels and unknown ids teach nothing, and
    without any usable label every score is 0.5. ``metadata`` names numeric columns
    of ``docs``; neither ids nor labels are inputs of a score.
    """
    p = params
    drawn = labelled_sample(labels.select(id_col, label_col), label_col, id_col, p.documents_per_label).toArrow()
    # Bounded by documents_per_label, so the sampled ids can go to every task.
    chosen = docs.sparkSession.createDataFrame(drawn).select(F.col(id_col).alias("_id"), label_col, "draw", "weight")
    content = [F.col(text_col).alias("text"), *(F.col(f"`{c}`") for c in metadata)]
    texts = docs.select(F.col(id_col).alias("_id"), *content).join(F.broadcast(chosen), "_id").drop("_id")
    sample = collect_texts(texts, label_col, "text", p.bytes_per_label).combine_chunks()
    model = None
    if sample.num_rows:
        model = FactorisationMachine(p.buckets + STRUCTURE + 1 + len(metadata), p)
        x = _features(sample.to_batches()[0], metadata, p.buckets)
        model.fit(x, sample.column(label_col).to_numpy(), sample.column("weight").to_numpy(), p.steps, p.decay)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in W.slices(whole, "text")):
            score = (model.score(_features(batch, metadata, p.buckets))[0] if model
                     else np.full(batch.num_rows, 0.5))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), *content)
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(rows, f"id {id_type}, score double").withColumnRenamed("id", id_col)
