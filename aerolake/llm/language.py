"""Language of documents by a linear-chain conditional random field over their words.

Each word gets scores from its affixes, its byte trigrams and per-language word
lists; learned transitions between neighbouring words and the forward-backward
algorithm turn them into label probabilities, so a text that switches languages is
labelled run by run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.sampling import collect_texts, labelled_sample

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageParams:
    """``documents_per_language`` and ``bytes_per_language`` bound the labelled texts that the model is fitted on.

    A chain covers up to ``chain_words`` consecutive words of one text; longer texts
    are labelled in several chains. ``lexicon_words`` most frequent words of each
    language in the sample form its word list.
    """

    documents_per_language: int = 300
    bytes_per_language: int = 16 << 20
    chain_words: int = 64
    lexicon_words: int = 2_000
    buckets: int = 1 << 16
    training_chains: int = 1_500
    steps: int = 40
    seed: int = 11


def _features(data: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, flat, with the position of each word's first one.

    A word has its first and last one to four bytes and all of its byte trigrams.
    """
    size = end - start
    kinds, owners = [], []
    for length in (1, 2, 3, 4):
        has = np.flatnonzero(size >= length)
        for side, at in ((0, start[has]), (1, end[has] - length)):
            code = np.full(len(has), 8 * length + side, np.uint64)
            for i in range(length):
                code = (code << np.uint64(8)) | data[at + i]
            kinds.append(code)
            owners.append(has)
    trigrams = np.maximum(size - 2, 0)
    owner = np.repeat(np.arange(len(start)), trigrams)
    at = start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(trigrams) - trigrams, trigrams)
    code = np.full(len(at), 1, np.uint64)
    for i in range(3):
        code = (code << np.uint64(8)) | data[at + i]
    owner = np.concatenate([*owners, owner])
    order = np.argsort(owner, kind="stable")
    index = (W.mix(np.concatenate([*kinds, code])) % np.uint64(buckets)).astype(np.int64)[order]
    return index, np.searchsorted(owner[order], np.arange(len(start)))


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for a small square ``b``, rounded alike for a row whatever rows are beside it."""
    total = a[..., :1] * b[0]
    for i in range(1, len(b)):
        total += a[..., i:i + 1] * b[i]
    return total


class ChainModel:
    """Weights of the word features and of the transitions between languages."""

    def __init__(self, languages: list[str], lexicons: list[np.ndarray], p: LanguageParams):
        self.p, self.languages, self.lexicons = p, languages, lexicons
        n = len(languages)
        self.weights = np.zeros((p.buckets, n), np.float32)
        self.in_lexicon = np.zeros((n, n), np.float32)
        self.moves = np.zeros((n, n))

    def listed(self, hashes: np.ndarray) -> np.ndarray:
        """Per word, which languages' word lists hold it."""
        found = np.zeros((len(hashes), len(self.lexicons)), np.float32)
        for i, lexicon in enumerate(self.lexicons):
            at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
            found[:, i] = lexicon[at] == hashes
        return found

    def scores(self, index: np.ndarray, first: np.ndarray, listed: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights[index], first, axis=0) + _times(listed, self.in_lexicon)

    def posteriors(self, scores: np.ndarray, within: np.ndarray, pairs: bool = False):
        """Label probabilities of each position by forward-backward.

        ``scores`` is (position, chain, label) and ``within`` tells the positions
        that a chain really has, which come first. With ``pairs`` the expected
        transitions over all chains are returned too.
        """
        factor = np.exp(scores - scores.max(axis=2, keepdims=True))
        move = np.exp(self.moves)
        forward, backward = np.empty_like(factor), np.ones_like(factor)
        forward[0] = factor[0]
        forward[0] /= forward[0].sum(axis=1, keepdims=True)
        for t in range(1, len(factor)):
            forward[t] = _times(forward[t - 1], move) * factor[t]
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
        for t in range(len(factor) - 1, 0, -1):
            back = _times(factor[t] * backward[t], move.T)
            back /= back.sum(axis=1, keepdims=True)
            backward[t - 1] = np.where(within[t][:, None], back, 1.0)
        found = forward * backward
        found /= found.sum(axis=2, keepdims=True)
        if not pairs:
            return found
        after = (factor[1:] * backward[1:]).reshape(-1, found.shape[2])
        before = forward[:-1].reshape(after.shape)
        norm = ((before @ move) * after).sum(axis=1)
        used = within[1:].ravel() / norm
        return found, move * ((before * used[:, None]).T @ after)


def _spans(texts: pa.Array):
    offsets, data = W.binary_buffers(texts)
    start, end, first = W.word_spans(offsets, data)
    return data, start, end, first, W.word_hashes(data, start, end, lower=True)


def fit(sample: pa.Table, label_col: str, text_col: str, p: LanguageParams) -> ChainModel | None:
    """Fit the chain on documents labelled as a whole; None without a labelled word.

    Every word carries its document's language. Training chains join runs of words
    from one to three documents, so that switches occur and transitions are learned.
    """
    data, start, end, first, hashes = _spans(sample.column(text_col).combine_chunks())
    labels = sample.column(label_col).to_pylist()
    some = [i for i in range(len(labels)) if first[i + 1] > first[i]]
    languages = sorted({labels[i] for i in some})
    if not languages:
        return None
    lexicons, own = [], []
    for language in languages:
        own.append([i for i in some if labels[i] == language])
        distinct, n = np.unique(np.concatenate([hashes[first[i]:first[i + 1]] for i in own[-1]]), return_counts=True)
        lexicons.append(np.sort(distinct[np.argsort(-n, kind="stable")[:p.lexicon_words]]))
    model = ChainModel(languages, lexicons, p)

    draw = np.random.default_rng(p.seed)
    words = np.zeros((p.chain_words, p.training_chains), np.int64)
    truth = np.zeros_like(words)
    for chain in range(p.training_chains):
        cuts = [0, *np.sort(draw.integers(1, p.chain_words, draw.integers(0, 3))), p.chain_words]
        for low, high in zip(cuts[:-1], cuts[1:]):
            language = draw.integers(len(languages))
            doc = own[language][draw.integers(len(own[language]))]
            at = first[doc] + draw.integers(first[doc + 1] - first[doc])
            # A short document is read again from its start.
            run = first[doc] + (at - first[doc] + np.arange(high - low)) % (first[doc + 1] - first[doc])
            words[low:high, chain], truth[low:high, chain] = run, language
    flat = words.ravel()
    index, begins = _features(data, start[flat], end[flat], p.buckets)
    counts = np.diff(np.append(begins, len(index)))
    listed = model.listed(hashes[flat])
    target = np.eye(len(languages))[truth.ravel()]
    moved = np.eye(len(languages))[truth[:-1].ravel()].T @ np.eye(len(languages))[truth[1:].ravel()]
    within = np.ones(words.shape, bool)
    state = [(w, np.zeros(w.shape), np.zeros(w.shape)) for w in (model.weights, model.in_lexicon, model.moves)]
    for step in range(1, p.steps + 1):
        scores = model.scores(index, begins, listed).reshape(*words.shape, -1).astype(np.float64)
        found, pairs = model.posteriors(scores, within, pairs=True)
        miss = found.reshape(target.shape) - target
        spread = np.repeat(miss, counts, axis=0)
        slopes = (np.stack([np.bincount(index, spread[:, k], p.buckets) for k in range(len(languages))], axis=1),
                  listed.T @ miss, pairs - moved)
        for (weight, mean, square), slope in zip(state, slopes):
            slope = slope / p.training_chains + 1e-3 * weight
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            rate = 0.1 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            weight -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(weight.dtype)
    return model


def _label_rows(model: ChainModel):
    size = model.p.chain_words

    def label(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Per row the mean label probabilities and the number of words per label."""
        data, start, end, first, hashes = _spans(batch.column("text"))
        count = np.diff(first)
        totals = np.zeros((2, batch.num_rows, len(model.languages)))
        if len(start):
            # Score each distinct spelling once, then lay the words out in chains.
            _, example, word = np.unique(W.word_hashes(data, start, end), return_index=True, return_inverse=True)
            index, begins = _features(data, start[example], end[example], model.p.buckets)
            scores = model.scores(index, begins, model.listed(hashes[example]))
            chains = -(-count // size)
            chain_of_row = np.cumsum(chains) - chains
            place = np.arange(len(start)) - np.repeat(first[:-1], count)
            chain = np.repeat(chain_of_row, count) + place // size
            shape = (size, int(chains.sum()))
            laid, within = np.zeros((*shape, len(model.languages)), np.float32), np.zeros(shape, bool)
            laid[place % size, chain] = scores[word]
            within[place % size, chain] = True
            found = model.posteriors(laid, within)[place % size, chain]
            some = count > 0
            totals[0, some] = np.add.reduceat(found, first[:-1][some], axis=0)
            totals[1, some] = np.add.reduceat(np.eye(len(model.languages))[found.argmax(axis=1)], first[:-1][some], axis=0)
        return totals[0] / np.maximum(count, 1)[:, None], totals[1].astype(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for batch in (part for whole in batches for part in W.slices(whole, "text")):
            share, words = label(batch)
            known = batch.column("has_letter").to_numpy(zero_copy_only=False)
            best = share.argmax(axis=1)
            score = np.where(known, share.max(axis=1).clip(0, 1), 0.0)
            ends = np.arange(0, len(names) * batch.num_rows + 1, len(names), dtype=np.int32)
            by_language = pa.MapArray.from_arrays(
                ends, pa.array(np.tile(names, batch.num_rows), pa.string()), pa.array(words.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.where(known, names[best], UNDETERMINED), pa.string()),
                 pa.array(score), by_language], ["id", "lang_pred", "score", "words_by_language"])
    return rows


def identify_languages(docs: DataFrame, labelled: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                       label_col: str = "lang", labelled_id_col: str | None = None,
                       params: LanguageParams = LanguageParams()) -> DataFrame:
    """Predict the language of each text in ``docs``, learning from ``labelled`` alone.

    Returns one row per input row: the id, ``lang_pred``, ``score`` (mean probability
    of that language over the words, 0 to 1) and ``words_by_language`` (how many words
    were labelled with each). A text that is null or has no letter is ``und`` with
    score 0, and so is every text when nothing labelled has a word. Null labels are
    never learned; of equally likely languages the first in the alphabet wins.
    ``id_col`` may have any type, also a struct of a whole row to carry along.
    """
    drawn_by = labelled_id_col or id_col
    sample = labelled_sample(labelled.select(drawn_by, text_col, label_col).where(F.col(text_col).isNotNull()),
                             label_col, drawn_by, params.documents_per_language)
    model = fit(collect_texts(sample, label_col, text_col, params.bytes_per_language), label_col, text_col, params)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    id_type = texts.schema["id"].dataType.simpleString()
    if model is None:
        found = texts.select("id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                             F.lit(None).cast("map<string,long>").alias("words_by_language"))
    else:
        found = texts.mapInArrow(_label_rows(model), f"id {id_type}, lang_pred string, score double, "
                                                     "words_by_language map<string,long>")
    return found.withColumnRenamed("id", id_col)
