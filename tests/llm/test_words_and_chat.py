"""Phrases, spelling variants and chat examples against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from aerolake.llm.chat import ChatTemplate, conversation_digests, read_examples, reply_examples
from aerolake.llm.collocations import PhraseParams, collocations
from aerolake.llm.spelling import document_spelling_variants, letter_runs, spelling_variants, word_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrases_by_counting(rows, least, longest, top):
    """All phrases counted one by one, and every phrase compared with every longer one."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                for i in range(len(found) - size + 1):
                    counts[lang or "und"][tuple(found[i:i + size])] += 1
    want = []
    for lang, of in counts.items():
        often = [p for p, a in of.items() if a >= least and len(p) > 1]
        inside = {q[i:j] for q in often for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and of[q] >= of[q[i:j]]}
        scored = []
        for p in often:
            if p not in inside:
                score, cut = min((1000 * of[p] * words[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -of[p], " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        want += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -score)
                 for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(want)


@pytest.mark.parametrize("bits", [8, 20])
def test_collocations_equal_counting_every_phrase(spark, bits):
    draw = random.Random(3)
    common = ["New York City\thall", "in  der Straße", "a b a b a b", "x"]
    texts = [" ".join(draw.choice(common) + draw.choice([" ", ", ", "\n", " über "]) for _ in range(30)) for _ in range(60)]
    rows = [(draw.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("en", ""), ("fr", " ., \t"), ("en", "y " * 50_000)]
    rows += rows[:5]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, phrase string").repartition(5)
    # With 8 bits the filter of word pairs lets nearly all pass.
    found = collocations(docs, top=25, params=PhraseParams(4, 12, bits))
    assert sorted(tuple(r) for r in found.collect()) == phrases_by_counting(rows, 12, 4, 25)


def test_collocations_of_nothing(nothing):
    assert collocations(nothing).count() == 0


def variants_by_comparison(counts, ratio=10):
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    others = {w: [x for x in counts if near(w, x)] for w in counts}
    form = {}
    for w, found in others.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        if best is not None and counts[best] >= ratio * counts[w]:
            form[w] = best

    def root(w):
        while w in form:
            w = form[w]
        return w
    return sorted((w, form.get(w), root(w), n, len(others[w]), counts.get(form.get(w))) for w, n in counts.items())


def key(row):
    return [(x is None, x) for x in row]


def test_spelling_variants_equal_comparing_all_words(spark):
    draw = random.Random(4)
    counts = {"".join(draw.choices("abé🙂", k=draw.randint(0, 5))): draw.choice([1, 1, 2, 30, 400, 9000]) for _ in range(400)}
    counts |= {"aaaa": 1, "aaaaa": 10, "aaaaaa": 100, "aaaaaaa": 1000, "z" * 300_000: 5, "z" * 299_999: 70}
    words = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()] + [(None, 3, None)], "word string, n long, id string")
    long = {w for w in counts if len(w) > 1000}
    found = [tuple(r) for r in spelling_variants(words).collect()]
    assert sorted((r for r in found if r[0] not in long), key=key) == sorted(
        variants_by_comparison({w: n for w, n in counts.items() if w not in long}), key=key)
    assert sorted((len(r[0]), len(r[1] or ""), len(r[2]), *r[3:]) for r in found if r[0] in long) == [
        (299_999, 0, 299_999, 70, 1, None), (300_000, 299_999, 299_999, 5, 1, 70)]


def test_words_of_documents(spark, nothing):
    rows = [(1, "Straßen, STRASSEN-strassen ÉCOLES écoles9Écoles"), (2, None), (3, ""), (1, "strassen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Only A-Z become lower-case; É does not.
    assert sorted(r.word for r in letter_runs(docs).collect()) == sorted(
        ["straßen", "strassen", "strassen", "Écoles", "écoles", "Écoles", "strassen"])
    assert [tuple(r) for r in word_counts(letter_runs(docs)).collect()] == [("strassen", 3)]
    assert document_spelling_variants(nothing).count() == 0


# Chats made up for the test; some texts hold control strings, whole, escaped or cut off.
CHATS = [
    (1, 0, "system", "Be short."), (1, 1, "user", "Hi <|end|> <\\|end|> <\\\\|end|>"), (1, 2, "assistant", "<|start|>assistant<|message|>x"),
    (1, 3, "user", "[INST]<"), (1, 4, "assistant", "<|end|"), (2, 5, "user", "no reply\\"), (3, 0, "assistant", None),
    (3, 0, "assistant", None), (3, 1, "assistant", "ünï 🙂</s>"), (3, 2, None, ""), (4, None, "<|message|>", "\n\n"),
    (None, 1, "assistant", "a"), (5, 1, "assistant", "later"), (5, 0, "user", "long " * 50_000), (5, 1, "assistant", "Later"),
]


def test_examples_hold_each_reply_after_its_context(spark):
    turns = spark.createDataFrame([(*r, "clash") for r in CHATS], "conv_id long, turn long, role string, text string, example string")
    chats = defaultdict(list)
    for conv, turn, role, text in CHATS:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    examples = reply_examples(turns)
    made = {(r.conv_id, r.example): r for r in examples.collect()}
    read = {r.conv_id: r for r in read_examples(examples).collect()}
    digests = {r.conv_id: tuple(r) for r in conversation_digests(turns).collect()}
    assert set(read) == set(chats)
    for conv, said in chats.items():
        said = [(role, text) for _, _, role, text in sorted(said)]
        replies = [text for role, text in said if role == "assistant"]
        assert [tuple(t) for t in read[conv].turns] == said and read[conv].replies == replies
        mine = [r for (c, _), r in sorted(made.items(), key=str) if c == conv]
        assert len(mine) == len(replies) + (said[-1][0] != "assistant")
        assert digests[conv] == (
            conv, len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(),
            len("".join(replies)), hashlib.sha256("".join(replies).encode()).hexdigest(), sum(len(r.text) for r in mine))
    second = made[1, 2]
    assert second.text[second.loss_start:second.loss_start + second.loss_length] == "<|end|"
    assert second.text.count("<|start|>") == 5 and made[1, 1].text.count("<|start|>") == 3
    assert conversation_digests(turns.limit(0)).count() == 0


def test_template_refuses_control_strings_that_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(start="<a<")
