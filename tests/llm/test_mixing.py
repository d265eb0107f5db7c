"""The mix of sources against its rules, on made-up documents."""

import random
from collections import defaultdict

from logflow.llm.mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string, size int"


def _targets(sizes, weights):
    """Share out the sum by weight; what exceeds three times a size goes to the rest."""
    full, left = {}, dict(weights)
    while left:
        level = (sum(sizes.values()) - sum(full.values())) / sum(left.values())
        over = [s for s, w in left.items() if w * level > 3 * sizes[s]]
        if not over:
            return full | {s: w * level for s, w in left.items()}
        for s in over:
            full[s] = 3.0 * sizes[s]
            del left[s]
    return full


def test_mix(spark):
    pick = random.Random(2)
    sources = ["b", "a", None, "ä", "", "Z", "tiny", "none"]
    rows = [(i, " x\ty" * pick.randint(0, 60), pick.choice(["b", *sources[:6]]), 1) for i in range(1_500)]
    rows += [(2_000, "a few words", "tiny", 1), (2_001, None, "none", 1), (2_002, " ", "none", 1),
             (None, "no id", "a", 1), (7, "same id", "a", 1), (7, "same id", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame(
        [(i, 50.0 if i % 2 else None) for i in range(1_500)] + [(1, -1.0), (3, 2.0)],
        "doc_id bigint, weight double")
    got = mix_sources(docs, weights).collect()
    assert sorted((str(r.doc_id), r.size, str(r.source)) for r in got) == sorted(
        (str(i), len((t or "").split()), str(s)) for i, t, s, _ in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken == r.copies * r.size and r.copies <= 3
    order = sorted((s for s in sizes if s is not None), key=str) + [None]
    want = _targets(sizes, {s: 1.0 + i % 3 for i, s in enumerate(order)})
    longest = max(r.size for r in got)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
        assert abs(taken[r.source] - r.target) <= longest / 2
    assert {r.copies for r in got if r.source == "tiny"} == {3}
    part = [r for r in got if r.source == "" and r.size]  # a source that is taken in part
    low = min(r.copies for r in part)
    often = [sum(r.copies > low for r in part if r.doc_id % 2 == k) for k in (0, 1)]
    assert often[1] > 2 * often[0]
    again = mix_sources(docs.repartition(7), weights).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_no_documents_and_no_words(spark):
    docs = spark.createDataFrame([(1, None, "a", 1), (2, "", None, 1)], SCHEMA)
    assert mix_sources(docs.limit(0)).count() == 0
    assert [(r.size, r.target, r.taken) for r in mix_sources(docs).collect()] == [(0, 0.0, 0)] * 2
