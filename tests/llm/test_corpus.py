"""Operators that compare whole tables, against brute force.  All rows are made up."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from logflow.llm import near_copies as copies
from logflow.llm import vectors
from logflow.llm.near_copies import drop_near_copies, near_copies
from logflow.llm.repeats import remove_repeats, repeat_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_repeated_windows(spark):
    pick = random.Random(5)
    base = [pick.choice("abcdefgh") for _ in range(300)]
    rows = [(i, " ".join(base[a: a + pick.randint(1, 90)] + [pick.choice("xyz") for _ in range(30)]))
            for i, a in enumerate(pick.choices(range(250), k=50))]
    rows += [(90, None), (91, ""), (92, "a " * 200), (93, "q " * 34), (None, "u v " * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for size in (35, 6):
        words = {i: WORD.findall(t or "") for i, t in rows}
        times = Counter(tuple(w[j: j + size]) for w in words.values()
                        for j in range(len(w) - size + 1))
        want = {}
        for i, w in words.items():
            gone = {k for j in range(len(w) - size + 1) if times[tuple(w[j: j + size])] > 1
                    for k in range(j, j + size)}
            want[i] = (len(w), len(gone))
        got = {r.doc_id: (r.n_words, r.n_removed) for r in repeat_digests(docs, size).collect()}
        assert got == want
    cleaned = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert (cleaned[90], cleaned[91], cleaned[92], cleaned[93]) == (None, "", "", "q " * 34)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_near_copies(spark):
    pick = random.Random(6)
    rows = [(1000, None), (1001, ""), (1002, "one two"), (1003, "One  two"), (1004, "one")]
    for group in range(12):
        base = [f"w{pick.randint(0, 999)}" for _ in range(pick.randint(30, 200))]
        for k in range(12):
            edits = pick.choices(range(len(base)), k=pick.randint(0, 4))
            rows.append((group * 12 + k, " ".join("new" if i in edits else w
                                                   for i, w in enumerate(base))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS kept")
    sets = {}
    for i, text in rows:
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[j: j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = _components(sets, linked)
    got = near_copies(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert near_copies(docs.limit(0)).count() == 0
    left = drop_near_copies(docs, 3, 85)
    assert {r.doc_id for r in left.collect()} == set(want.values())


def test_near_copies_in_large_regions(spark, monkeypatch):
    """Links near the limit are found however many texts agree in the first values."""
    monkeypatch.setattr(copies, "LARGE", 1)
    rows = []
    for pair in range(100):  # 89 of 107 runs in common
        words = [f"w{pair}x{i}" for i in range(100)]
        edited = [f"new{i}" if i in (20, 50, 80) else w for i, w in enumerate(words)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(edited))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_copies(docs, 3, 80).collect()}
    assert got == {i: i // 2 * 2 for i, _ in rows}


def test_a_region_of_very_close_copies_is_split(spark, monkeypatch):
    neighbours = copies._neighbours

    def bounded(table: pa.Table) -> pa.Table:
        assert max(Counter(table["block"].to_pylist()).values()) <= 80
        return neighbours(table)

    monkeypatch.setattr(copies, "LARGE", 40)
    monkeypatch.setattr(copies, "_neighbours", bounded)
    rows = [(i, " ".join("new" if w == i else f"w{w}" for w in range(900))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.component_id for r in near_copies(docs, 3, 80).collect()} == {0}


def test_tasks_of_a_large_group_of_copies_stay_small(spark, monkeypatch):
    """Each text of such a group is sent about twice, and few of them meet in a task."""
    confirm, sent = copies._confirm, spark.sparkContext.accumulator(0)

    def bounded(size, share):
        def run(table: pa.Table) -> pa.Table:
            assert table.num_rows < 100
            sent.add(table.num_rows)
            return confirm(size, share)(table)
        return run

    monkeypatch.setattr(copies, "LARGE_TEXTS", 4_000)
    monkeypatch.setattr(copies, "_confirm", bounded)
    rows = [(i, " ".join("new" if w == i else f"w{w}" for w in range(200))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.component_id for r in near_copies(docs, 3, 80).collect()} == {0}
    assert sent.value <= 4 * len(rows)


def test_near_copies_that_a_division_of_their_group_parts(spark, monkeypatch):
    """Groups of candidates fall into several sets of copies, all larger than what is compared at once."""
    monkeypatch.setattr(copies, "LARGE", 15)
    monkeypatch.setattr(copies, "LARGE_TEXTS", 1_500)
    pick = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):  # each text differs from the next in a few words, the ends have little in common
        if i % 3 == 0:
            base[pick.randrange(120)] = f"new{i}"
        rows.append((i // 2, " ".join(f"own{i}" if w == i % 120 else x for w, x in enumerate(base))))
    pick.shuffle(rows)
    sets = []
    for _, text in rows:
        w = text.split()
        sets.append({tuple(w[j: j + 3]) for j in range(len(w) - 2)})
    linked = [(a, b) for a in range(150) for b in range(a)
              if 100 * len(sets[a] & sets[b]) >= 94 * len(sets[a] | sets[b])]
    label = _components(range(150), linked)
    least = {}
    for k, (i, _) in enumerate(rows):
        least[label[k]] = min(i, least.get(label[k], i))
    assert len(least) > 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_copies(docs, 3, 94).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter(
        (i, least[label[k]]) for k, (i, _) in enumerate(rows))


def test_different_texts_with_one_id_stay_apart(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(100)) for c in "ab")
    rows = [(7, one), (7, two), (7, two), (3, two + " end"), (9, None), (9, None), (9, ""), (None, one),
            (None, one), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_copies(docs).collect())
    assert got == {(7, 96, 7, True): 1, (7, 96, 3, False): 2, (3, 97, 3, True): 1, (9, 0, 9, True): 3,
                   (None, 96, None, True): 2, (None, 0, None, True): 1}
    left = Counter(tuple(r) for r in drop_near_copies(docs).collect())
    assert left == Counter([(7, one), (3, two + " end"), (9, None), (9, ""), (None, one), (None, None)])


def test_texts_without_candidates_are_not_shuffled(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(20)] + [(7, None)], "doc_id bigint, text string")
    rows = docs.where("doc_id IN (3, 8)").selectExpr("doc_id", "xxhash64(text) AS text_hash").checkpoint()
    found = copies._whole_texts(docs, rows)
    assert sorted((r.doc_id, r.text) for r in found.collect()) == [(3, "text 1"), (8, "text 4")]
    assert "LeftSemi, BuildRight" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("cell, visitors", [(2_000, 20_000), (40, 50)])
def test_near_vectors(spark, monkeypatch, cell, visitors):
    monkeypatch.setattr(vectors, "CELL", cell)
    monkeypatch.setattr(vectors, "VISITORS", visitors)
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(30, 16))
    x = np.repeat(centres, 8, 0) + random_.normal(0, 0.28, (240, 16))
    x[50:90] = x[9]  # equal vectors, linked with each other and with the neighbours of one
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16),
             (904, [None] * 16), (905, [1.0]), (906, (x[0] * 1e-200).tolist())]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    x = np.vstack([x, x[0]])
    ids = [*range(240), 906]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    linked = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True) if a != b]
    want = _components([r[0] for r in rows], linked)
    links = Counter(a for a, _ in linked)
    got = vectors.near_vectors(table).collect()
    assert {r.vec_id: (r.component_id, r.n_links) for r in got} == {
        i: (want[i], links[i]) for i in want}
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_near_vectors_of_several_lengths(spark):
    rows = [(i, [1.0, i / 100, 0.0]) for i in range(5)] + [(9, [1.0, 0.0]), (10, [2.0, 0.0]), (11, [0.0, 1.0]),
                                                           (12, [3.0]), (13, [4.0]), (14, [-4.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.component_id, r.n_links) for r in vectors.near_vectors(table).collect()}
    assert got == {**{i: (0, 4) for i in range(5)}, 9: (9, 1), 10: (9, 1), 11: (11, 0), 12: (12, 1),
                   13: (12, 1), 14: (14, 0)}


def test_vectors_are_stored_once_however_many_cells_they_border_on(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 20)
    monkeypatch.setattr(vectors, "VISITORS", 40)
    stored = []
    keep = DataFrame.checkpoint

    def checkpoint(frame, *args):
        out = keep(frame, *args)
        stored.extend(len(r.vectors) for r in out.collect() if "vectors" in out.columns)
        return out

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint)
    x = np.random.default_rng(4).normal(size=(400, 32)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    assert vectors.near_vectors(table).where("n_links > 0").count() == 0
    assert len(stored) > 5 and sum(stored) == x.nbytes
