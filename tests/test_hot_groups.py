"""Reports that cut a busy user, basket or feed partition into parts, with the parts made small.

All rows are made up; the expected values come from plain loops over them.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from logflow.plans import ads, feeds, visitors
from logflow.plans.traffic import device_hourly_peak

START = dt.datetime(2026, 3, 2)
EVENTS = ("topic string, kafka_partition int, msg_offset bigint, arrival_ts timestamp, event_ts timestamp, "
          "event_date date, user_id bigint, page_id bigint, action string")


def _events(spark, rows):
    """Views of (user, page, seconds after the start)."""
    times = [START + dt.timedelta(seconds=s) for _, _, s in rows]
    return spark.createDataFrame(
        [("t", 0, i, t, t, t.date(), u, p, "view") for i, ((u, p, _), t) in enumerate(zip(rows, times, strict=True))],
        EVENTS)


def test_moves_across_stretches_of_time(spark):
    pick = random.Random(1)
    rows = [(pick.choice([1, 1, 1, 2, None]), pick.randint(1, 4), pick.randint(0, 40) * 900)
            for _ in range(300)]
    by_user = defaultdict(list)
    for i, (user, page, second) in enumerate(rows):
        if user:
            by_user[user].append((second, i, page))
    moves, users = Counter(), defaultdict(set)
    for user, views in by_user.items():
        views.sort()
        for (a, _, page), after in zip(views, [*views[1:], None], strict=True):
            to = after[2] if after and after[0] - a <= 1_800 else None
            moves[page, to] += 1
            users[page, to].add(user)
    got = visitors.page_flow(_events(spark, rows)).collect()
    assert {(r.from_page, r.to_page): (r.moves, r.users) for r in got} == {
        k: (n, len(users[k])) for k, n in moves.items()}


def test_pairs_of_a_basket_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(visitors, "BASKET_BLOCK", 3)
    pick = random.Random(2)
    rows = [(u, p, 60 * p) for u in range(12) for p in range(30) if pick.random() < 0.4 or u == 3]
    baskets = defaultdict(set)
    for user, page, _ in rows:
        baskets[page].add(user)
    want = {}
    for a in baskets:
        near = [(-len(x & y) / len(x | y), -len(x & y), b) for b in baskets
                if b != a and len((x := baskets[a]) & (y := baskets[b])) >= 3]
        want |= {(a, b): (-n, k + 1) for k, (_, n, b) in enumerate(sorted(near)[:10])}
    got = visitors.related_pages(_events(spark, rows)).collect()
    assert {(r.page_id, r.related_page_id): (r.shared, r.rank) for r in got} == want


def test_pairs_of_large_baskets_are_not_shuffled(spark):
    rows = [(u, p, p) for u in range(4) for p in range(300)]
    found = visitors.related_pages(_events(spark, rows))
    assert found.count() == 3_000
    assert {(r.page_id, r.related_page_id) for r in found.where("page_id < 2").collect()} == {
        (p, q) for p in range(2) for q in range(11) if q != p}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"a#\d+L < b#\d+L", plan)


def test_gaps_across_stretches_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(feeds, "STRETCH", 10)
    present = [1, 2, 5, 9, 10, 19, 20, 57, 58, 58]
    rows = [("t", 0, o, START + dt.timedelta(seconds=o)) for o in present] + [("t", 1, 7, START)]
    positions = spark.createDataFrame(
        rows, "topic string, kafka_partition int, msg_offset bigint, arrival_ts timestamp")
    got = feeds.feed_gaps(positions).collect()
    assert sorted((r.first_missing, r.last_missing, r.missing) for r in got) == [
        (3, 4, 2), (6, 8, 3), (11, 18, 8), (21, 56, 36)]
    for r in got:
        assert r.before_ts == START + dt.timedelta(seconds=r.first_missing - 1)
        assert r.after_ts == START + dt.timedelta(seconds=r.last_missing + 1)


def test_clicks_are_credited_to_the_latest_search(spark):
    pick = random.Random(3)
    def moment():
        return START + dt.timedelta(minutes=5 * pick.randint(0, 100))

    searches = [(pick.choice("aab"), moment(), pick.choice(["x", "y", "é"])) for _ in range(60)]
    clicks = [(pick.choice("aabc"), moment()) for _ in range(90)]
    want = Counter()
    for user, at in clicks:
        before = [(t, k) for u, t, k in searches if u == user and t <= at]
        last = max((t for t, _ in before), default=None)
        soon = last and at - last <= dt.timedelta(minutes=30)
        want[min(k for t, k in before if t == last) if soon else None] += 1
    got = ads.keyword_ad_clicks(
        spark.createDataFrame(searches, "user_name string, arrival_ts timestamp, keyword string"),
        spark.createDataFrame(clicks, "user_name string, arrival_ts timestamp")).collect()
    assert {r.keyword: r.ad_clicks for r in got} == dict(want)
    assert {r.keyword: r.searches for r in got if r.keyword} == Counter(k for _, _, k in searches)


def test_a_second_run_adds_no_one_to_the_blacklist(spark, tmp_path):
    rows = [("flood", d, s) for d in (2, 3) for s in range(25)] + [("calm", 2, s) for s in range(19)]
    rows += [("listed", 2, 1)] * 20 + [("unblocked", 2, s) for s in range(20)]
    clicks = spark.createDataFrame(
        [(u, dt.date(2026, 3, d), START + dt.timedelta(days=d, seconds=s)) for u, d, s in rows],
        "user_name string, click_date date, arrival_ts timestamp")
    entries = [("listed", True, START), ("unblocked", False, START), ("unblocked", None, START)]
    path = str(tmp_path / "blacklist")
    spark.createDataFrame(entries, "user_name string, blocked boolean, listed_at timestamp").write.parquet(path)
    added = [tuple(r) for r in ads.extend_blacklist(clicks, path).collect()]
    when = START + dt.timedelta(days=2, seconds=19)
    assert sorted(added) == [("flood", True, when), ("unblocked", True, when)]
    assert Counter(map(tuple, spark.read.parquet(path).collect())) == Counter(entries + added)
    assert ads.extend_blacklist(clicks, path).count() == 0


def test_hourly_peak_beyond_64_bits(spark):
    hour, most = 3_600_000, 2**63 - 1
    rows = [("d", 5 * hour, most, most), ("d", 5 * hour + 1, most, 1), ("d", 7 * hour, 9, 0),
            ("d", 30 * hour, 0, 0), ("e", hour, 4, 0), ("e", 2 * hour, 1, 3), ("e", most, 1, 1)]
    lines = spark.createDataFrame(
        rows, "device_id string, ts_ms bigint, up_traffic bigint, down_traffic bigint")
    got = {(r.device_id, r.day.day): (r.peak_hour, int(r.peak_traffic), int(r.day_traffic), r.peak_share)
           for r in device_hourly_peak(lines).collect()}
    assert got == {("d", 1): (5, 3 * most + 1, 3 * most + 10, 1.0), ("d", 2): (6, 0, 0, None),
                   ("e", 1): (1, 4, 8, 0.5)}
