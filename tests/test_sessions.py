"""User sessions against a brute-force split of each user's views at gaps over 30 minutes.

The events are made up for the test: a busy user with views spread over many gap-wide buckets,
views exactly one gap apart and one microsecond more, anonymous views, other actions and null
pages.
"""

from __future__ import annotations

import datetime as dt
import random

from logflow.plans.news import user_sessions

GAP = dt.timedelta(minutes=30)
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _brute(rows):
    per_user: dict = {}
    for user, ts, page, action in rows:
        if action == "view" and user is not None:
            per_user.setdefault(user, []).append((ts, page))
    out = set()
    for user, views in per_user.items():
        views.sort(key=lambda v: v[0])
        session = [views[0]]
        for prev, cur in zip(views, views[1:]):
            if cur[0] - prev[0] > GAP:
                out.add(_summary(user, session))
                session = []
            session.append(cur)
        out.add(_summary(user, session))
    return out


def _summary(user, session):
    first, last = session[0][0], session[-1][0]
    pages = {p for _, p in session if p is not None}
    return (user, first, last, (last - first) // dt.timedelta(milliseconds=1), len(session),
            len(pages))


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    t = T0
    for _ in range(2000):  # the busy user: mostly short gaps, sometimes a long pause
        t += dt.timedelta(seconds=rnd.choice([5, 40, 300, 1200, 1799, 3600]))
        rows.append((1, t, rnd.choice([1, 2, 3, None]), "view"))
    rows += [
        (2, T0, 10, "view"), (2, T0 + GAP, 11, "view"),
        (2, T0 + 2 * GAP + dt.timedelta(microseconds=1), 12, "view"),
        (3, T0, 5, "view"), (3, T0, 5, "view"), (3, T0 + dt.timedelta(hours=5), None, "view"),
        (None, T0, 1, "view"), (4, T0, 1, "register"), (4, T0 + GAP, 2, "view"),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, event_ts timestamp, page_id bigint, action string")
    got = {tuple(r) for r in user_sessions(df).collect()}
    assert got == _brute(rows)
    user2 = sorted(r[1] for r in got if r[0] == 2)
    assert user2 == [T0, T0 + 2 * GAP + dt.timedelta(microseconds=1)]
