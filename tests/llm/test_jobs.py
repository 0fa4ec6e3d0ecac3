"""Digests and flags of the jobs over a folder of tables, worked out again in plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm import jobs
from aerolake.llm.byte_bpe import Vocabulary


def _texts(spark, source):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{source}/documents.parquet").collect()}


def test_token_digests(spark, data_root):
    source = f"{data_root}/sf0.001"
    texts = _texts(spark, source)
    encode = Vocabulary("byte_bpe_multi_50k.tiktoken").encoding().encode_ordinary
    for r in jobs.byte_bpe_documents(spark, source).collect():
        ids = encode(texts[r.doc_id])
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                hashlib.sha256(texts[r.doc_id].encode()).hexdigest())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    start = 0
    for r in sorted(jobs.token_file_round_trip(spark, source).collect()):
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_kept_words_digest(spark, data_root):
    source = f"{data_root}/sf0.001"
    seen, want = set(), {}
    for doc, text in sorted(_texts(spark, source).items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone[i:i + 20] |= window in seen
            seen.add(window)
        kept = " ".join(w for w, cut in zip(words, gone) if not cut)
        want[doc] = (len(words), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeated_passage_removal(spark, source).collect()} == want


def test_held_out_rows_and_predictions(spark, data_root):
    source = f"{data_root}/sf0.001"
    for job, parts, left_out in ((jobs.document_quality, 5, 0), (jobs.document_languages, 4, 2)):
        for r in job(spark, source).collect():
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == left_out) and 0 <= r.score <= 1
            assert "predicted" not in r or r.predicted == (r.score >= 0.3)
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{source}/labels.parquet").where(F.col("quality").isNotNull()).collect()}
    judged = [r.predicted == truth[r.doc_id] for r in jobs.document_quality(spark, source).collect() if r.held_out and r.doc_id in truth]
    assert np.mean(judged) > 0.8
