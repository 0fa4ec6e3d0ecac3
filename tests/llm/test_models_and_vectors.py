"""Classifiers on held-out rows; vector search and mixing against brute force."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from aerolake.llm.language import ChainModel, LanguageParams, identify_languages
from aerolake.llm.mixing import MixParams, mix_sources, repetition_rates
from aerolake.llm.neighbours import GraphParams, search_neighbours
from aerolake.llm.quality import score_quality
from aerolake.llm.sampling import collect_texts, labelled_sample
from aerolake.llm.top_k import exact_top_k
from tests.llm.conftest import made_up_words

SMALL = LanguageParams(training_chains=200, steps=20)


def test_languages_of_held_out_and_mixed_texts(spark, documents, nothing):
    # Two made-up languages with their own letters; the last text switches between them.
    rows = [(i, " ".join(made_up_words(40, i, "abcde" if i % 2 else "vwxyz")), "one" if i % 2 else "two")
            for i in range(80)]
    mixed = " ".join(made_up_words(60, 900, "abcde") + made_up_words(20, 901, "vwxyz"))
    docs = spark.createDataFrame([*rows, (80, mixed, None), (81, None, "one"), (82, "12 34 !", "two")],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 60"), params=SMALL).collect()}
    assert all(found[i].lang_pred == lang and found[i].score > 0.8 for i, _, lang in rows)
    assert found[80].lang_pred == "one" and abs(found[80].words_by_language["two"] - 20) <= 3
    assert [(found[i].lang_pred, found[i].score) for i in (81, 82)] == [("und", 0.0)] * 2
    assert identify_languages(documents, nothing).where("lang_pred <> 'und'").count() == 0
    assert identify_languages(nothing, documents, params=SMALL).count() == 0


def test_quality_of_held_out_texts(spark, documents, nothing):
    rows = [(i, " ".join(w + ("!!#" if i % 2 else "") for w in made_up_words(30, i)), i % 7) for i in range(120)]
    docs = spark.createDataFrame([*rows, (120, None, None), (121, "", 0)], "doc_id long, text string, n_chars long")
    labels = docs.where("doc_id < 80").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    found = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(found) == 122 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] > 0.5) == (i % 2 == 0) for i in range(80, 120))
    assert {r.score for r in score_quality(documents, labels.limit(0)).collect()} == {0.5}
    assert score_quality(nothing, labels).count() == 0


def test_samples_of_labelled_texts_are_bounded_in_bytes(spark):
    rows = [(i % 50, "x" * (900 if i == 7 else 100), "a" if i < 300 else "b") for i in range(310)] + [(1, None, "b"), (2, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = collect_texts(labelled_sample(docs, "lang", "doc_id", 1_000), "lang", "text", 8_000).to_pandas()
    assert sample.groupby("lang").size().to_dict() == {"a": 80, "b": 11}
    assert sample["text"].dropna().str.len().max() == 100 and sample["draw"].is_monotonic_increasing
    assert abs(sample[sample["lang"] == "a"]["weight"].sum() - 300) < 1e-6
    assert collect_texts(labelled_sample(docs.limit(0), "lang", "doc_id", 9), "lang", "text", 99).num_rows == 0


def _vectors(spark, n: int, dims: int):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(8, dims))
    values = (centres[draw.integers(8, size=n)] + draw.normal(size=(n, dims))).astype(np.float32)
    values[10:40] = values[9]  # equal vectors
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(values)]
    odd = [(n, None, ""), (n + 1, [0.0] * dims, ""), (n + 2, [float("nan")] * dims, ""), (n + 3, [None] * dims, ""),
           (None, values[0].tolist(), ""), rows[3]]
    return values, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id string")


def test_exact_top_k_equals_brute_force(spark):
    values, vectors = _vectors(spark, 300, 20)
    whole = np.floor(values.astype(np.float64) * 256).astype(np.int64)
    whole = np.vstack([whole, np.full((1, 20), -1 << 40), np.zeros((1, 20), np.int64)])
    found = exact_top_k(vectors, F.col("vec_id") % 50 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.id, r.score))
    for q in range(0, 300, 50):
        scores = whole[:300] @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert got[q] == [(i, scores[i]) for i in order]
    assert exact_top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_exact_top_k_searches_every_part_in_many_tasks(spark):
    vectors = spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.col("id") / 256).alias("embedding"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = exact_top_k(vectors.repartition(8), F.col("vec_id") == 100).orderBy("rank").collect()
    finally:
        spark.conf.unset(setting)
    assert [(r.id, r.score) for r in found] == [(i, 100 * i) for i in range(399, 394, -1)]


def test_neighbour_search_finds_nearly_all(spark):
    values, vectors = _vectors(spark, 600, 16)
    params = GraphParams(degree=16, orders=4, leaf=100, beam=60)
    found = search_neighbours(vectors, F.col("vec_id") % 20 == 0, k=10, params=params).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.id)
    hits = 0
    for q in range(0, 600, 20):
        scores = values.astype(np.float64) @ values[q].astype(np.float64)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        assert len(got[q]) == 10 and q not in got[q]
        hits += len(set(best) & set(got[q]))
    assert hits >= 0.9 * 300
    assert search_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def _recall(values, found, k):
    """Share of the true k best, by inner product, that a search found."""
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, set()).add(r.id)
    hits = 0
    for q, ids in got.items():
        scores = values.astype(np.float64) @ values[q].astype(np.float64)
        hits += len(ids & set([i for i in np.argsort(-scores) if i != q][:k]))
    return hits / (k * len(got))


def test_neighbour_search_beside_a_very_long_vector(spark):
    values, vectors = _vectors(spark, 1500, 16)
    values = values / np.linalg.norm(values, axis=1, keepdims=True)
    values[-1] *= 1000
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    params = GraphParams(degree=16, orders=4, leaf=100, beam=60)
    found = search_neighbours(vectors, (F.col("vec_id") % 50 == 0), k=10, params=params)
    assert _recall(values, found, 10) >= 0.9


def test_neighbour_search_over_vectors_of_mixed_length(spark):
    values, _ = _vectors(spark, 3000, 16)
    values = values / np.linalg.norm(values, axis=1, keepdims=True)
    values *= np.exp(0.5 * np.random.default_rng(8).normal(size=(len(values), 1)))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    params = GraphParams(degree=16, orders=4, leaf=100, beam=60)
    found = search_neighbours(vectors, (F.col("vec_id") % 50 == 0), k=10, params=params)
    assert _recall(values, found, 10) >= 0.9


def test_neighbour_search_goes_on_until_it_settles(spark):
    values, vectors = _vectors(spark, 1500, 16)
    # Few vectors are looked at in a step, so a search needs many steps.
    params = GraphParams(degree=16, orders=2, leaf=50, beam=60, expand=6)
    found = search_neighbours(vectors, F.col("vec_id") % 50 == 0, k=10, params=params)
    assert _recall(values, found, 10) >= 0.95


def test_mixture_reaches_target_weights(spark, documents, nothing):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("own").alias("copy"),
                                      F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = mix_sources(docs, MixParams({"small": 1, "large": 1})).cache()
    share = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(share["small"] - 10_000) < 500 and abs(share["large"] - 10_000) < 500
    # Poisson with mean 5: the number of documents of the small source without a copy.
    present = mixed.where("source = 'small'").select("doc_id").distinct().count()
    assert abs((2_000 - present) - 2_000 * np.exp(-5)) < 15
    assert mixed.exceptAll(mix_sources(docs, MixParams({"small": 1, "large": 1}))).count() == 0
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    order = [r.doc_id for r in mixed.select("doc_id").limit(1_000).collect()]
    assert order != sorted(order)
    rates = {r.source: r.rate for r in repetition_rates(documents, "source", MixParams(exponent=1.0)).collect()}
    assert set(rates) == {None, "src0", "src1"} and all(abs(rate - 1) < 1e-9 for rate in rates.values())
    assert mix_sources(documents, copy_col=None).columns == documents.columns
    assert mix_sources(nothing).count() == 0


def test_language_scores_do_not_depend_on_partitions(spark):
    # Made-up languages that share letters; every word also stands in capitals.
    rows = [(i, " ".join(w.upper() if j % 3 == 0 else w for j, w in enumerate(made_up_words(30 + i, i, "abcdef" if i % 2 else "defghi"))),
             "one" if i % 2 else "two") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = [sorted(tuple(r) for r in identify_languages(docs.repartition(n), docs.where("doc_id < 40"), params=SMALL)
                    .select("doc_id", "lang_pred", "score").collect()) for n in (1, 13)]
    assert found[0] == found[1]


def test_forward_backward_equals_all_label_sequences():
    draw = np.random.default_rng(2)
    model = ChainModel(["a", "b", "c"], [], LanguageParams(buckets=8))
    model.moves = draw.normal(size=(3, 3))
    scores, sizes = draw.normal(size=(5, 2, 3)), (5, 3)
    within = np.arange(5)[:, None] < np.array(sizes)
    found = model.posteriors(scores, within)
    for chain, size in enumerate(sizes):
        total = np.zeros((size, 3))
        for labels in itertools.product(range(3), repeat=size):
            weight = np.exp(sum(scores[t, chain, y] for t, y in enumerate(labels))
                            + sum(model.moves[y, z] for y, z in zip(labels, labels[1:])))
            total[range(size), labels] += weight
        assert np.allclose(found[:size, chain], total / total.sum(axis=1, keepdims=True))
