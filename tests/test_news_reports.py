"""Visitor counts of the news reports on made-up events with the awkward cases: anonymous
views, a real user whose id equals the anonymous marker, no anonymous views and no views."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from logflow.plans import news
from logflow.plans.news import ANONYMOUS_USER, overall_uv

SCHEMA = "user_id bigint, page_id bigint, action string"


def _brute(rows):
    views = [r for r in rows if r[2] == "view"]
    return (len(views),
            len({ANONYMOUS_USER if r[0] is None else r[0] for r in views}),
            len({r[0] for r in views if r[0] is not None}))


@pytest.mark.parametrize("rows", [
    [(None, 1, "view"), (None, 2, "view"), (7, 1, "view"), (7, 1, "view"), (8, 2, "register")],
    [(None, 1, "view"), (ANONYMOUS_USER, 1, "view"), (5, 2, "view")],
    [(3, 1, "view"), (4, 1, "view")],
    [(None, 1, "view")],
    [(None, 1, "register")],
    [],
])
def test_overall_uv_matches_counting_by_hand(spark, rows):
    got = overall_uv(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [_brute(rows)]


def test_a_large_feed_gets_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(news, "TASK_ROWS", 10, raising=False)
    pick = random.Random(5)
    seen, records = defaultdict(list), []
    for i in range(300):
        user, page, section = pick.choice([1, 2, 3, "null"]), pick.choice([1, 2, 3, "null"]), pick.choice(["a", "b", "null"])
        records += [("t", 0, i, f"2026-03-02 {1_772_409_600_000 + i} {user} {page} {section} view")] * pick.randint(1, 2)
        seen[user].append((page, section))
    feed = spark.createDataFrame(records, "topic string, kafka_partition int, msg_offset bigint, value string")
    feed.selectExpr("*", "timestamp '2026-03-02 01:00:00' AS arrival_ts").write.parquet(str(tmp_path / "news_log.parquet"))
    found = news.run_user_daily_activity(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == len(records) // 10 + 1
    assert {r.user_id: (r.views, r.pages, r.sections) for r in found.collect()} == {
        u: (len(v), *(len({x[k] for x in v} - {"null"}) for k in (0, 1))) for u, v in seen.items() if u != "null"}
