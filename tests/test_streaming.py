"""Streaming jobs replayed over several files with stops and restarts.

The feed tables are cut by arrival time into several Parquet files in a fresh source folder (the
cut is made here only to drive the test).  Each job processes part of the files, stops, sees new
files arrive and is restarted from its checkpoint; the final output must equal the whole-table
result from DuckDB, with nothing lost and nothing written twice.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logflow.sources.ingest import NEWS_RECORDS_SQL, read_quarantine, read_typed
from logflow.sources.tables import SCHEMAS, read_stream_table, read_table
from logflow.streaming import ads as stream_ads
from logflow.streaming import news as stream_news
from logflow.streaming import search as stream_search
from logflow.streaming.archive import (
    LIVE_ARCHIVE_SQL,
    LIVE_SOURCES,
    archive_counts,
    run_archives,
    start_archive,
)
from logflow.streaming.runner import flush_open_windows, read_output, run_windowed
from tests.compare import assert_same
from tests.conftest import duck_for

PARTS = 4


def _cut_by_arrival(spark, data_dir: str, table: str, time_col: str = "arrival_ts"):
    """Write table ``table`` as PARTS files of consecutive arrival-time ranges; return their
    folders in arrival order."""
    df = read_table(spark, data_dir, table)
    lo, hi = df.agg(F.min(time_col), F.max(time_col)).first()
    span = (hi - lo) / PARTS
    root = tempfile.mkdtemp(prefix=f"cut-{table}-")
    folders = []
    for i in range(PARTS):
        start = lo + span * i
        part = df.where(F.col(time_col) >= F.lit(start))
        if i < PARTS - 1:
            part = part.where(F.col(time_col) < F.lit(lo + span * (i + 1)))
        folder = os.path.join(root, f"part{i}")
        part.coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _feed_into(source: str, folders: list[str], upto: int):
    """Make the first ``upto`` cut files visible in the watched source folder."""
    os.makedirs(source, exist_ok=True)
    for i, folder in enumerate(folders[:upto]):
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                dst = os.path.join(source, f"p{i}-{name}")
                if not os.path.exists(dst):
                    os.link(os.path.join(folder, name), dst)


def _archive(spark, table: str, source: str, out: str, files_per_batch: int):
    stream = read_stream_table(spark, source, table, files_per_batch)
    start_archive(stream, table, out).awaitTermination()


def _write_batches(spark, source: str, batches: list[list[tuple]]):
    """One feed file per batch of (partition, offset, arrival second of the day, value)."""
    for i, batch in enumerate(batches):
        rows = [(o, "t", p, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s), v)
                for p, o, s, v in batch]
        folder = os.path.join(tempfile.mkdtemp(prefix="made-batch-"), "b")
        spark.createDataFrame(rows, SCHEMAS["news_log"]).coalesce(1).write.parquet(folder)
        _feed_into(source, [folder], 1)
        for name in os.listdir(source):  # file times decide the order of batches
            if name.startswith("p0-"):
                path = os.path.join(source, f"b{i}-{name}")
                os.rename(os.path.join(source, name), path)
                os.utime(path, (1_800_000_000 + i, 1_800_000_000 + i))


@pytest.fixture(scope="module")
def duck_small(sf_small):
    return duck_for(sf_small)


def test_news_metrics_resume_across_restarts(spark, sf_small, duck_small):
    folders = _cut_by_arrival(spark, sf_small, "news_log")
    work = tempfile.mkdtemp(prefix="news-metrics-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    _feed_into(source, folders, 2)
    stream_news.run_news_window_metrics(spark, source, out, max_files_per_trigger=1,
                                        delay_seconds=0)
    _feed_into(source, folders, PARTS)
    stream_news.run_news_window_metrics(spark, source, out, max_files_per_trigger=1,
                                        delay_seconds=0)
    sqls = {"page_pv": stream_news.PAGE_PV_SQL, "page_uv": stream_news.PAGE_UV_SQL,
            "registrations": stream_news.REGISTRATIONS_SQL,
            "bounce_users": stream_news.BOUNCE_USERS_SQL,
            "section_pv": stream_news.SECTION_PV_SQL}
    for metric, sql in sqls.items():
        assert_same(stream_news.read_news_metric(spark, out, metric), duck_small, sql)


def test_news_metrics_count_redelivered_copies_once(spark, sf_small, duck_small):
    folders = _cut_by_arrival(spark, sf_small, "news_log")
    # A made-up redelivery: a sample of already delivered records (the first two parts) sent
    # again, with the same position and arrival time, after them and before later records.
    copies = os.path.join(tempfile.mkdtemp(prefix="news-copies-"), "copies")
    spark.read.parquet(*folders[:2]).sample(fraction=0.3, seed=3).coalesce(1) \
        .write.parquet(copies)
    order = folders[:2] + [copies] + folders[2:]
    work = tempfile.mkdtemp(prefix="news-redelivery-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    _feed_into(source, order, 3)
    stream_news.run_news_window_metrics(spark, source, out, max_files_per_trigger=1)
    _feed_into(source, order, len(order))
    stream_news.run_news_window_metrics(spark, source, out, max_files_per_trigger=1)
    sqls = {"page_pv": stream_news.PAGE_PV_SQL, "page_uv": stream_news.PAGE_UV_SQL,
            "registrations": stream_news.REGISTRATIONS_SQL,
            "bounce_users": stream_news.BOUNCE_USERS_SQL,
            "section_pv": stream_news.SECTION_PV_SQL}
    for metric, sql in sqls.items():
        assert_same(stream_news.read_news_metric(spark, out, metric), duck_small, sql)


def test_news_metrics_restart_without_new_data_changes_nothing(spark, sf_small, duck_small):
    out = tempfile.mkdtemp(prefix="news-metrics-rerun-")
    source = os.path.join(sf_small, "news_log.parquet")
    stream_news.run_news_window_metrics(spark, source, out, ["page_pv"])
    stream_news.run_news_window_metrics(spark, source, out, ["page_pv"])
    assert_same(stream_news.read_news_metric(spark, out, "page_pv"), duck_small,
                stream_news.PAGE_PV_SQL)


def test_hot_keywords_resume_across_restarts(spark, sf_small, duck_small):
    folders = _cut_by_arrival(spark, sf_small, "search_feed")
    work = tempfile.mkdtemp(prefix="hot-keywords-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    _feed_into(source, folders, 1)
    stream_search.run_hot_keyword_windows(spark, source, out, max_files_per_trigger=1)
    _feed_into(source, folders, PARTS)
    stream_search.run_hot_keyword_windows(spark, source, out, max_files_per_trigger=1)
    assert_same(read_output(spark, out, "hot_keyword_counts", stream_search.COUNTS_SCHEMA),
                duck_small, stream_search.HOT_KEYWORD_COUNTS_SQL)
    assert_same(read_output(spark, out, "hot_keywords", stream_search.TOP_SCHEMA),
                duck_small, stream_search.HOT_KEYWORDS_SQL)


def test_news_archive_resume_without_loss_or_duplicates(spark, sf_small, duck_small):
    folders = _cut_by_arrival(spark, sf_small, "news_log")
    work = tempfile.mkdtemp(prefix="news-archive-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    _feed_into(source, folders, 2)
    _archive(spark, "news_log", source, out, 1)
    _feed_into(source, folders, PARTS)
    _archive(spark, "news_log", source, out, 1)
    assert_same(read_typed(spark, "news_log", out), duck_small,
                stream_news.NEWS_STREAM_ARCHIVE_SQL)
    bad = read_quarantine(spark, "news_log", out)
    assert_same(bad, duck_small, f"""
        SELECT DISTINCT msg_offset, topic, kafka_partition, arrival_ts, value, reject_reason
        FROM ({NEWS_RECORDS_SQL}) WHERE reject_reason IS NOT NULL""")


def test_search_archive_resume_without_loss_or_duplicates(spark, sf_small, duck_small):
    folders = _cut_by_arrival(spark, sf_small, "search_feed")
    work = tempfile.mkdtemp(prefix="search-archive-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    _feed_into(source, folders, 3)
    _archive(spark, "search_feed", source, out, 2)
    _feed_into(source, folders, PARTS)
    _archive(spark, "search_feed", source, out, 2)
    assert_same(read_typed(spark, "search_feed", out), duck_small,
                stream_search.SEARCH_FEED_ARCHIVE_SQL)


def test_live_archive_accounts_for_every_record(spark, sf_small, duck_small):
    work = tempfile.mkdtemp(prefix="live-archive-")
    source, out = (os.path.join(work, name) for name in ("source", "out"))
    cut = {t: _cut_by_arrival(spark, sf_small, t) for t in LIVE_SOURCES}
    for upto in (1, 3, PARTS):  # two stops and restarts, several batches in between
        for table, folders in cut.items():
            _feed_into(os.path.join(source, table), folders, upto)
        run_archives({t: read_stream_table(spark, os.path.join(source, t), t, 1) for t in cut}, out)
    assert_same(archive_counts(spark, LIVE_SOURCES, out), duck_small, LIVE_ARCHIVE_SQL)
    assert_same(read_typed(spark, "news_log", f"{out}/news_log"), duck_small,
                stream_news.NEWS_STREAM_ARCHIVE_SQL)


def test_a_failing_source_ends_the_live_archive(spark, sf_small):
    out = tempfile.mkdtemp(prefix="live-archive-fails-")
    clicks = read_stream_table(spark, os.path.join(sf_small, "ad_click_lines.parquet"), "ad_click_lines")
    broken = clicks.withColumn("line", F.raise_error(F.lit("no more lines")).cast("string"))
    with pytest.raises(Exception, match="no more lines"):
        run_archives({"ad_click_lines": broken}, out)


def test_archive_keeps_records_of_a_partition_far_behind(spark):
    work = tempfile.mkdtemp(prefix="archive-lag-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    view = "2026-03-02 1772409602148 1 2 s view"
    # Partition 1 lags by 50 seconds and then by hours; offset 1 of partition 0 comes three times.
    _write_batches(spark, source, [
        [(0, 1, 40_000, view), (0, 1, 40_000, view)],
        [(0, 2, 40_060, view), (1, 1, 39_950, view), (0, 1, 40_000, view)],
        [(1, 2, 39_955, view), (1, 3, 20_000, "junk"), (1, 1, 39_950, view)],
        [(1, 4, 100, view), (1, 3, 20_000, "junk")],
    ])
    _archive(spark, "news_log", source, out, 1)
    got = sorted((r.kafka_partition, r.msg_offset) for r in read_typed(spark, "news_log", out).collect())
    assert got == [(0, 1), (0, 2), (1, 1), (1, 2), (1, 4)]
    assert [r.msg_offset for r in read_quarantine(spark, "news_log", out).collect()] == [3]
    folders = [d for d in os.listdir(out) if d.startswith("batch_id=")]
    assert len(folders) == 4


def test_views_of_a_partition_hours_behind_count_in_their_windows(spark):
    work = tempfile.mkdtemp(prefix="pv-lag-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    view = "2026-03-02 1772409602148 1 2 s view"
    _write_batches(spark, source, [  # offset 1 of partition 1 comes twice, hours late
        [(0, 1, 40_000, view)], [(0, 2, 42_000, view), (1, 1, 38_000, view)],
        [(1, 1, 38_000, view), (1, 2, 40_001, view)], [(0, 3, 42_001, view)], [(1, 3, 1_000, view)],
    ])
    stream_news.run_news_window_metrics(spark, source, out, max_files_per_trigger=1)
    got = {r.window_start: r.pv for r in stream_news.read_news_metric(spark, out, "page_pv").collect()}
    assert got == {dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s): n
                   for s, n in ((1_000, 1), (38_000, 1), (40_000, 2), (42_000, 2))}
    users = stream_news.read_news_metric(spark, out, "page_uv").collect()
    assert [r.uv for r in users] == [1] * 4


def test_an_event_dated_ahead_leaves_timely_views_alone(spark):
    work = tempfile.mkdtemp(prefix="pv-ahead-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    midnight = 1_772_409_600_000

    def view(second: int) -> str:
        return f"2026-03-02 {midnight + second * 1000} 1 2 s view"

    _write_batches(spark, source, [
        [(0, 1, 100, view(100)), (0, 2, 101, view(90_000))], [(0, 3, 200, view(150))],
        [(0, 4, 9_000, view(8_900)), (0, 5, 9_001, view(10))], [(1, 1, 700, view(100))],
    ])
    job = stream_news.page_pv_event_time_job()
    run_windowed(spark, job, read_stream_table(spark, source, "news_log", 1), out).awaitTermination()
    flush_open_windows(spark, job, out)
    got = read_output(spark, out, "page_pv_event_time",
                      "window_start timestamp, page_id bigint, pv bigint").collect()
    assert sorted(r.pv for r in got) == [1, 1, 3]


def test_searches_behind_the_newest_arrival_count_in_all_their_windows(spark):
    work = tempfile.mkdtemp(prefix="hot-lag-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    _write_batches(spark, source, [
        [(0, 1, 1_000, "u k ")], [(0, 2, 1_030, "u k ")], [(0, 3, 1_031, "u k ")],
        [(1, 1, 1_015, "u k ")],
    ])
    stream_search.run_hot_keyword_windows(spark, source, out, max_files_per_trigger=1)
    got = read_output(spark, out, "hot_keyword_counts", stream_search.COUNTS_SCHEMA)
    assert sum(r.n for r in got.collect()) == 24


def test_blacklist_filter_resume_without_repeats(spark, sf_small, duck_small):
    folders = _cut_by_arrival(spark, sf_small, "ad_click_lines")
    work = tempfile.mkdtemp(prefix="blacklist-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    blacklist = read_table(spark, sf_small, "ad_blacklist")
    _feed_into(source, folders, 2)
    stream_ads.start_blacklist_filter(spark, source, blacklist, out,
                                      max_files_per_trigger=1).awaitTermination()
    _feed_into(source, folders, PARTS)
    stream_ads.start_blacklist_filter(spark, source, blacklist, out,
                                      max_files_per_trigger=1).awaitTermination()
    passed = spark.read.parquet(f"{out}/passed").select(*stream_ads.PASSED_COLUMNS)
    assert_same(passed, duck_small, stream_ads.BLACKLIST_FILTER_SQL)


def test_event_time_windows_count_only_timely_views(spark, sf_small, duck_small):
    out = tempfile.mkdtemp(prefix="pv-event-time-")
    got = stream_news.run_page_pv_event_time(spark, sf_small, out)
    assert_same(got, duck_small, stream_news.PAGE_PV_EVENT_TIME_SQL)


def test_event_time_windows_resume_across_restarts(spark, sf_small, duck_small):
    folders = _cut_by_arrival(spark, sf_small, "news_log")
    work = tempfile.mkdtemp(prefix="pv-event-time-restart-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    job = stream_news.page_pv_event_time_job()
    for upto in (2, PARTS):
        _feed_into(source, folders, upto)
        stream = read_stream_table(spark, source, "news_log", max_files_per_trigger=1)
        run_windowed(spark, job, stream, out).awaitTermination()
        flush_open_windows(spark, job, out)
    got = read_output(spark, out, "page_pv_event_time",
                      "window_start timestamp, page_id bigint, pv bigint")
    assert_same(got, duck_small, stream_news.PAGE_PV_EVENT_TIME_SQL)
