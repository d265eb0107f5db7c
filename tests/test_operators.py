"""Reusable operators against brute-force Python versions on small hand-made rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from logflow.operators import (
    add_global_position,
    broadcast_if_small,
    cogroup_lists,
    filter_optional_lists,
    hash_sample,
    hash_top_n,
    sorted_value_lists,
    sorted_with_position,
    top_n_per_group,
)
from logflow.plans.news import page_section_views
from logflow.plans.search import platform_city_grid


def test_filter_optional_lists(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y"), (None, "x"), ("a", None)], "c string, p string")
    assert filter_optional_lists(df, {"c": [], "p": None}).count() == 4
    assert set(map(tuple, filter_optional_lists(df, {"c": ["a"], "p": []}).collect())) == {
        ("a", None), ("a", "x")}
    assert filter_optional_lists(df, {"c": ["a"], "p": ["x"]}).collect() == [("a", "x")]


def test_top_n_per_group_breaks_ties_and_never_exceeds_n(spark):
    rows = [("d1", "k1", 7), ("d1", "k2", 7), ("d1", "k3", 8), ("d1", "k4", 6), ("d1", "k5", 8),
            ("d2", "k1", 1)]
    df = spark.createDataFrame(rows, "d string, k string, uv bigint")
    got = top_n_per_group(df, ["d"], [F.desc("uv"), F.asc("k")], 3, "rank").collect()
    assert sorted((r.d, r.rank, r.k) for r in got) == [
        ("d1", 1, "k3"), ("d1", 2, "k5"), ("d1", 3, "k1"), ("d2", 1, "k1")]


def test_global_position_matches_a_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), f"n{rnd.randint(0, 30)}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "score int, name string, id int").repartition(7)
    got = add_global_position(df, [F.desc("score"), F.asc("name"), F.asc("id")], "pos")
    want = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert [(r.pos, r.id) for r in got.orderBy("pos").collect()] == [
        (i + 1, r[2]) for i, r in enumerate(want)]


def test_sorted_positions_split_a_dominant_tie(spark):
    rows = [(7, "hot")] * 45_000 + [(7, None), (3, "a"), (3, "a"), (9, "z"), (None, "n")]
    df = spark.createDataFrame(rows, "score int, name string").repartition(5)
    order = [F.asc_nulls_first("score"), F.asc_nulls_first("name")]
    out = sorted_with_position(df, order)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [tuple(r) for r in out.collect()] == [(*r, i + 1) for i, r in enumerate(want)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = out.select("name", F.spark_partition_id().alias("task")).where("name = 'hot'")
        assert tasks.distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted_with_position(df.limit(0), order).count() == 0


def test_page_ranks_of_a_dominant_section(spark):
    pages = [("big", p, 1 + p % 3) for p in range(300)] + [("a", 900, 2), ("z", 901, 5), ("z", 902, 5)]
    rows = [("view", s, p) for s, p, n in pages for _ in range(n)] + [("view", None, 1), ("view", "a", None)]
    events = spark.createDataFrame(rows, "action string, section string, page_id bigint")
    want, total = {}, {"big": 600, "a": 2, "z": 10}
    for section in total:
        own = sorted((-n, p) for s, p, n in pages if s == section)
        want |= {(section, p): (-n, total[section], i + 1) for i, (n, p) in enumerate(own)}
    got = page_section_views(events).collect()
    assert {(r.section, r.page_id): (r.pv, r.section_pv, r.rank_in_section) for r in got} == want
    assert [r.section for r in got] == ["big"] * 300 + ["z"] * 2 + ["a"]


def test_cogroup_null_keys_and_one_sided_keys(spark):
    left = spark.createDataFrame([("a", 1), ("a", None), (None, 3), ("b", 2)], "k string, v bigint")
    right = spark.createDataFrame([("a", 9), ("a", 8), (None, 5), ("c", 1)], "k string, w bigint")
    got = {r.k: (r.vs, r.ws) for r in
           cogroup_lists(left, right, "k", "v", "w", "vs", "ws").collect()}
    assert got == {"a": ([1], [8, 9]), None: ([3], [5]), "b": ([2], []), "c": ([], [1])}


def test_sorted_value_lists_match_sorting_all_values(spark):
    rnd = random.Random(11)
    # A hot key holds most rows; values repeat, and some keys and values are null.
    keys = ["hot"] * 700 + [f"k{rnd.randint(0, 40)}" for _ in range(300)] + [None] * 20
    rows = [(k, rnd.choice(["b", "a", "c", "a", None, "é", "Z", ""])) for k in keys]
    rows.append(("only-null", None))
    df = spark.createDataFrame(rows, "k string, v string").repartition(5)
    want: dict = {}
    for k, v in rows:
        want.setdefault(k, [])
        if v is not None:
            want[k].append(v)
    want = {k: sorted(vs) for k, vs in want.items()}
    got = {r.k: r.vs for r in sorted_value_lists(df, ["k"], "v", "vs").collect()}
    assert got == want


def test_platform_grid_has_every_pair(spark):
    rows = [("c1", "p1", "u1"), ("c1", "p1", "u2"), ("c2", "p2", "u1"), (None, "p3", "u3"),
            ("c3", None, "u1"), ("c3", None, "u1")]
    df = spark.createDataFrame(rows, "city string, platform string, user_name string")
    seen = {("c1", "p1"): (2, 2), ("c2", "p2"): (1, 1), (None, "p3"): (1, 1), ("c3", None): (2, 1)}
    want = {(c, p, *seen.get((c, p), (0, 0)))
            for c in ("c1", "c2", "c3", None) for p in ("p1", "p2", "p3", None)}
    assert {tuple(r) for r in platform_city_grid(df).collect()} == want


def _h(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def test_hash_sample_matches_md5_rule(spark):
    rows = [("t", p, o) for p in range(3) for o in range(400)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset bigint")
    got = {tuple(r) for r in hash_sample(df, 0.3, 42, ["topic", "kafka_partition",
                                                      "msg_offset"]).collect()}
    want = {r for r in rows if _h(f"42:{r[0]}:{r[1]}:{r[2]}") < 0.3 * 2 ** 32}
    assert got == want
    assert 0.2 < len(got) / len(rows) < 0.4


def test_hash_top_n_takes_smallest_hashes(spark):
    users = [f"user{i}" for i in range(500)]
    df = spark.createDataFrame([(u,) for u in users], "u string")
    got = [r.u for r in hash_top_n(df, 20, 42, "u").collect()]
    want = sorted(users, key=lambda u: (_h(f"42:{u}"), u))[:20]
    assert got == want
    assert hash_top_n(df, 1000, 42, "u").count() == 500


def test_broadcast_if_small_respects_the_bound(spark):
    small = spark.range(10)
    assert "broadcast" in small.join(broadcast_if_small(small, 100), "id")._jdf.queryExecution() \
        .optimizedPlan().toString().lower()
    big = spark.range(1000)
    plan = spark.range(5).join(broadcast_if_small(big, 100), "id")._jdf.queryExecution() \
        .optimizedPlan().toString().lower()
    assert "broadcast" not in plan
