"""The corpus pipeline from made-up documents to tokens."""

from __future__ import annotations

import random

import corpus_pipeline
from aerolake.llm.byte_bpe import Vocabulary
from tests.llm.conftest import SCHEMA, made_up_words


def test_stages_keep_columns_and_take_effect(spark, documents, scratch_dir):
    docs = documents.select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    kept, ids = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        kept = spark.read.parquet(f"{scratch_dir}/{name}")
        assert kept.columns == docs.columns
        ids[name] = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids["language"] == [0, 1, 2, 6, 7, 8, 9, 9, 10, 11, 12]
    # Of the copies 0, 1, 2 and one without an id, one stays.
    assert ids["near duplicates"] == ids["repeated passages"]
    assert [i for i in ids["near duplicates"] if i > 2] == [6, 7, 8, 9, 10, 11, 12]
    assert spark.read.parquet(f"{scratch_dir}/near duplicates").count() == 8
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    tokens = corpus_pipeline.run(spark, scratch_dir).collect()
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == batch
    encode = Vocabulary("byte_bpe_multi_50k.tiktoken").encoding().encode_ordinary
    mixed = {(r.doc_id, r.text) for r in spark.read.parquet(f"{scratch_dir}/mixture").collect()}
    assert {(r.doc_id, r.text) for r in tokens} == mixed and all(r.ids == encode(r.text) for r in tokens)


def test_no_text_is_lost_without_labels_or_with_shared_ids(spark):
    # Made-up texts of different words; two sources number their documents alike.
    texts = [" ".join(made_up_words(60, seed)) for seed in range(30, 42)]
    docs = spark.createDataFrame([(i // 2, text, None, f"s{i % 2}", 1) for i, text in enumerate(texts)] * 2,
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, kept, "")
    assert sorted(r.text for r in once.collect()) == sorted(texts)
    assert sorted(r.text for r in corpus_pipeline.cut_repeated_passages(spark, once, "").collect()) == sorted(texts)


def test_a_clearly_wrong_language_label_is_replaced(spark):
    # Two made-up languages of fifty words each.
    words, draw = (made_up_words(50, 1, "abcd"), made_up_words(50, 2, "wxyz")), random.Random(5)
    rows = [(i, " ".join(draw.choices(words[i % 2 == 0], k=40)), "one" if i % 2 else "two", "s", 1) for i in range(200)]
    rows[7], rows[8] = (*rows[7][:2], "two", "s", 1), (*rows[8][:2], None, "s", 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_identified_languages(spark, docs, "").collect()}
    assert found == {i: "one" if i % 2 else "two" for i in range(200)}


def test_every_stage_takes_an_empty_table(spark, nothing):
    docs = nothing.select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_two_changed_words_in_eighty_are_no_near_duplicate(spark):
    # Made-up texts: 0.81 of their runs of four words are shared, but only 0.77 of those of five.
    words = [f"{word}{i}" for i, word in enumerate(made_up_words(80, 21))]
    changed = [*words[:25], "one", *words[26:55], "two", *words[56:]]
    docs = spark.createDataFrame([(i, " ".join(text), "en", "s", 1, "", "") for i, text in enumerate((words, changed))],
                                 SCHEMA)
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").count() == 2
