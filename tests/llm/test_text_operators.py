"""Text operators against plain Python versions of what they compute."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm import token_files as T
from aerolake.llm.byte_bpe import ChunkParams, Vocabulary, decode_ids, encode_texts
from aerolake.llm.licences import TEMPLATES, scan_licences
from aerolake.llm.near_duplicates import Sketcher, near_duplicate_groups
from aerolake.llm.passages import PassageParams, _packed_windows, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_byte_bpe_equals_whole_text_encoding(documents, nothing):
    vocabulary = Vocabulary("byte_bpe_multi_50k.tiktoken")
    encode = vocabulary.encoding().encode_ordinary
    # Small chunks: most texts are cut, and one has a letter run longer than an overlap.
    encoded = encode_texts(documents.select("doc_id", "text"), vocabulary, params=ChunkParams(100, 20))
    back = decode_ids(encoded, vocabulary).collect()
    texts = sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in documents.collect())
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.decoded.decode()) for r in back) == texts
    assert all(r.ids == encode(r.decoded.decode()) for r in back)
    assert encode_texts(nothing, vocabulary).count() == 0


def _links(docs):
    sets = {}
    for r in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(documents, nothing):
    found = near_duplicate_groups(documents).collect()
    want = _links([r for r in documents.collect() if r.doc_id is not None])
    assert len(found) == documents.count()
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == want[r.doc_id] and r.kept == (r.doc_id == r.component_id)
    assert near_duplicate_groups(nothing).count() == 0


def test_near_duplicates_of_many_changed_copies(spark):
    # Made-up copies that each change one word of a text: linked with most others, not with all.
    base = [f"w{i}" for i in range(90)]
    rows = [(i, " ".join(base[:5 * (i % 17)] + [f"new{i}"] + base[5 * (i % 17) + 1:])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = _links(docs.collect())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == want


@pytest.mark.parametrize("size", [1, 7, 400])
def test_sketch_coordinates_agree_with_similarity(size):
    draw, sketcher = np.random.default_rng(size), Sketcher(150)
    agree = []
    for _ in range(60):
        shared = draw.integers(0, 1 << 62, 3 * size).astype(np.uint64)
        own = draw.integers(0, 1 << 62, 2 * size).astype(np.uint64)
        a, b = (sketcher.sketch(np.append(shared, part)) for part in (own[:size], own[size:]))
        agree.append((a == b).mean())
        assert a.max() < np.iinfo(np.uint64).max
    assert abs(np.mean(agree) - 0.6) < 0.04


def test_passages_equal_a_scan_in_order(documents, nothing):
    rows = {(r.doc_id, r.text): r for r in remove_repeated_passages(documents).collect()}
    seen, want = set(), []
    for doc_id, text in sorted({(r.doc_id if r.doc_id is not None else 1 << 62, r.text or "")
                                for r in documents.collect()}):
        words, covered = WORD.findall(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                covered.update(range(i, i + 20))
            seen.add(window)
        want.append((doc_id, len(words), len(covered), [w for i, w in enumerate(words) if i not in covered]))
    got = sorted({(r.doc_id if r.doc_id is not None else 1 << 62, r.n_words, r.n_removed, r.text or "")
                  for r in rows.values()})
    assert [(*r[:3], WORD.findall(r[3])) for r in got] == want
    assert remove_repeated_passages(documents).columns == [*documents.columns, "n_words", "n_removed"]
    assert remove_repeated_passages(nothing).count() == 0


def test_windows_around_a_common_phrase_are_spread(spark, documents):
    # Made-up texts: ten words that all share, between words that only one text has.
    phrase = [f"common{i}" for i in range(10)]
    texts = [(i, i, " ".join([*(f"a{i}x{j}" for j in range(15)), *phrase, *(f"b{i}x{j}" for j in range(15))]))
             for i in range(400)]
    rows = spark.createDataFrame(texts, "id long, text_key int, text string")
    sizes = [r.size for r in _packed_windows(rows, PassageParams(together=10), 64).groupBy("bucket")
             .agg(F.sum("size").alias("size")).collect()]
    assert max(sizes) < sum(sizes) / 8
    spread = remove_repeated_passages(documents, params=PassageParams(together=2))
    assert spread.exceptAll(remove_repeated_passages(documents)).count() == 0


def test_licences_in_lines_and_whole_texts(spark, nothing):
    mit = TEMPLATES["MIT"][2].replace(". ", ".\n\n")
    texts = [f"Some words here\n{mit}\nand more of them", "x y\nreleased under the MIT licence\nReleased under the MIT License",
             "All rights reserved", None, "", "the software is good and the software is free"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(x.licence, x.first_line) for x in r.licences] for r in scan_licences(docs).collect()}
    assert found == {0: [("MIT", 2)], 1: [("MIT", 3)], 2: [("All rights reserved", 1)], 3: [], 4: [], 5: []}
    assert scan_licences(nothing).count() == 0


def test_licences_at_any_place_in_a_text(spark):
    mit, isc = " ".join(TEMPLATES["MIT"][2].split()), " ".join(TEMPLATES["ISC"][0].split())
    texts = ["The code was written for a course in 2019 and is released under the MIT License.",
             f"Some words of the author come before {mit} and others of the author after it",
             "\n".join(mit.replace(". ", ".\n").split(", ")) + "\n\n" + "\n".join(isc.split(", ")),
             "It was licensed under the Apache License, Version 1.1 in the past", f"{mit} {mit}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [x.licence for x in r.licences] for r in scan_licences(docs).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 2: ["MIT", "ISC"], 3: [], 4: ["MIT", "MIT"]}


def test_gnu_licences_are_told_apart(spark):
    notice = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General
        Public License as published by the Free Software Foundation; either version {2} of the License, or (at your
        option) any later version."""
    rest = """ This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License
        for more details. You should have received a copy of the GNU {1}General Public License along with this {0}; if
        not, see <http://www.gnu.org/licenses/>."""
    kinds = {"GPL-2.0": ("program", "", "2"), "GPL-3.0": ("program", "", "3"), "LGPL-2.1": ("library", "Lesser ", "2.1"),
             "LGPL-3.0": ("library", "Lesser ", "3"), "AGPL-3.0": ("program", "Affero ", "3")}
    texts = [(name, (notice + rest).format(*words)) for name, words in kinds.items()]
    texts += [(name, TEMPLATES[name][-1]) for name in [*kinds, "Apache-2.0", "MPL-2.0", "CC0-1.0", "Unlicense"]]
    found = scan_licences(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert all(max(r.licences, key=lambda x: x.last_line - x.first_line).licence == r.doc_id for r in found)


def test_token_files_round_trip(spark, documents, nothing, scratch_dir):
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    T.write_token_files(documents, f"{scratch_dir}/ids")
    rows = sorted(T.read_token_files(spark, f"{scratch_dir}/ids").collect(), key=lambda r: r.start)
    texts = sorted((r.doc_id, r.text or "") for r in documents.collect() if r.doc_id is not None)
    start = 0
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    T.write_token_files(nothing, f"{scratch_dir}/none")
    assert T.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_damaged_token_block_is_found(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "some words to encode " * 20)], "doc_id long, text string")
    T.write_token_files(docs, f"{scratch_dir}/ids")
    files = spark.read.parquet(f"{scratch_dir}/ids")
    # The checksums are deliberately corrupted for the test.
    files.withColumn("checksums", F.reverse(F.hex("checksums")).cast("binary")).write.parquet(f"{scratch_dir}/bad")
    with pytest.raises(Exception, match="checksum"):
        T.read_token_files(spark, f"{scratch_dir}/bad").collect()


def test_new_words_are_encoded_together():
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = T._Encoder(file.read())
    plain, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    texts = [" ".join(f"w{i}é's" for i in range(5000)), "", " ", "a  b \n\n c\t", " x\u00a0", "\n y\u00a0\u2003 z", "\r\n end<|endoftext|> "]
    found = encoder.encode(texts)
    assert [ids.tolist() for ids in found] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert len(given) < 50


def test_coder_restores_skewed_and_random_ids():
    draw = np.random.default_rng(0)
    ids = np.concatenate([np.zeros(500, np.int64), draw.integers(0, 50_257, 500), draw.zipf(1.3, 1000) % 50_257])
    blocks = ids.reshape(4, -1)
    words, used = T.compress(blocks, 197)
    assert (T.decompress(words, used, 500, 197) == blocks).all() and used[0] < 30
    assert zlib.crc32(words.tobytes()) == zlib.crc32(T.compress(blocks, 197)[0].tobytes())
    assert pa.array(used).null_count == 0
