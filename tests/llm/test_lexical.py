"""Ranked search against scores computed one by one.  All texts are made up."""

import math
import random
import re

import pytest

from logflow.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def test_terms():
    text = "".join(map(chr, range(0x250))) + "Straße-ÉTÉ don't 5x 東京 "
    assert [t.decode() for t in lexical.terms_of(text)] == _terms(text)
    assert lexical.terms_of(None) == lexical.terms_of("") == lexical.terms_of("- !") == []


@pytest.mark.parametrize("pass_bytes", [16_000_000, 60])
def test_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(lexical, "PASS_BYTES", pass_bytes)
    pick = random.Random(8)
    words = [f"w{int(pick.paretovariate(0.6)) % 60}" for _ in range(5_000)]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(1, 80)))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(15)]  # ties
    docs += [(500, None), (501, ""), (502, "..."), (None, "w1 w2"), (503, "Ünique W1 " * 900)]
    items = [(i, " ".join(pick.choices(words, k=6))) for i in range(12)]
    items += [(20, docs[7][1]), (21, None), (22, "absent"), (23, "ünique"), (3, "w4 W5"), (3, "w4 W5")]
    n_docs = sum(1 for _, t in docs if _terms(t))
    total = sum(len(_terms(t)) for _, t in docs)
    holders: dict = {}
    for _, text in docs:
        for t in set(_terms(text)):
            holders[t] = holders.get(t, 0) + 1
    want = set()
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in _terms(text)}
        scores = []
        for doc, text in docs:
            have = _terms(text)
            if doc is None or not have:
                continue
            m = 10 + 90 * len(have) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * have.count(t) // (1000 * have.count(t) + 8 * m))
                        for t in terms if t in have)
            if score > 0:
                scores.append((-score, doc))
        want |= {(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:10])}
    texts = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS score")
    queries = spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "1 AS rank")
    got = [tuple(r) for r in lexical.search_documents(texts.repartition(5), queries).collect()]
    assert set(got) == want and len(got) == len(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical.search_documents(docs.limit(0), items).count() == 0
    assert lexical.search_documents(docs, items.limit(0)).count() == 0
