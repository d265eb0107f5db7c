"""Field rules of the log formats on small hand-made rows, including malformed ones.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from logflow.functions.columns import split_fields
from logflow.plans.text import tokenize_lines, word_count
from logflow.plans.traffic import device_daily_traffic
from logflow.sources import ingest as I
from logflow.sources.files import read_table_text, write_table_text
from logflow.sources.tables import read_table


def _parts(spark, texts, sep):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(split_fields(F.col("s"), sep)).collect()]


def test_split_drops_trailing_empty_fields_only(spark):
    got = _parts(spark, ["a  b ", " a", "", "  ", "a", None], " ")
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a"], None]


def test_split_on_tab_keeps_spaces(spark):
    assert _parts(spark, ["x\t\ty\t\t", " x \t y"], "\t") == [["x", "", "y"], [" x ", " y"]]


def test_word_count_tokens(spark):
    lines = spark.createDataFrame(
        [("harbour", 1, "the ferry leaves the quay before the gulls wake"),
         ("harbour", 2, "Before noon the fog lifts, gulls follow"),
         ("harbour", 3, ""), ("harbour", 4, "  "), ("harbour", 5, "tide\tlow  Möwe ")],
        "file_name string, line_no bigint, line string")
    got = {r.word: r.n for r in word_count(lines).collect()}
    assert got == {"the": 4, "gulls": 2, "ferry": 1, "leaves": 1, "quay": 1, "before": 1,
                   "wake": 1, "Before": 1, "noon": 1, "fog": 1, "lifts,": 1, "follow": 1,
                   "": 2, "tide\tlow": 1, "Möwe": 1}
    order = [(r.n, r.word) for r in word_count(lines).collect()]
    assert order == sorted(order, key=lambda x: (-x[0], x[1]))
    tokens = tokenize_lines(lines).where("line_no = 5").collect()
    assert [(t.pos, t.token) for t in tokens] == [(1, "tide\tlow"), (2, ""), (3, "Möwe")]


def test_news_values(spark):
    rows = [
        (1, "2026-03-02 1772409602148 307 1515 culture view"),    # valid
        (2, "2026-03-02 1772409600000 null NULL Null register"),  # valid, nulls in any case
        (3, "2026-03-02 1772409600000 7 8 home View"),            # action is case-sensitive
        (4, "2026-03-02 1772409600000 7 8 home view extra"),      # seven fields
        (5, "2026-03-02 17724x9600000 7 8 home view"),            # non-numeric ts_ms
        (6, "2026-02-30 1772409600000 7 8 home view"),            # impossible date
        (7, ""),                                                   # empty value
        (8, "2026-03-02  1772409600000 7 8 view"),                # double space
        (9, "2026-03-02 1772409600000 u7 8 home view"),           # bad user id
    ]
    feed = spark.createDataFrame(
        [("news-access", 0, off, dt.datetime(2026, 3, 2), v) for off, v in rows],
        "topic string, kafka_partition int, msg_offset bigint, arrival_ts timestamp, value string")
    parsed = {r.msg_offset: r for r in I.parse_news_log(feed).collect()}
    assert parsed[1].reject_reason is None and parsed[1].user_id == 307
    assert parsed[1].event_ts == dt.datetime(2026, 3, 2, 0, 0, 2, 148000)
    assert parsed[2].reject_reason is None
    assert (parsed[2].user_id, parsed[2].page_id, parsed[2].section) == (None, None, None)
    assert parsed[3].reject_reason == "bad action"
    assert parsed[4].reject_reason == "field count"
    assert parsed[5].reject_reason == "bad ts_ms"
    assert parsed[6].reject_reason == "bad date"
    assert parsed[7].reject_reason == "field count"
    assert parsed[8].reject_reason is not None
    assert parsed[9].reject_reason == "bad user_id"


def test_news_copies_count_once(spark):
    row = ("news-access", 0, 5, dt.datetime(2026, 3, 2), "2026-03-02 1772409602148 1 2 s view")
    retry = ("news-access", 0, 6, dt.datetime(2026, 3, 2, 0, 0, 1), row[4])
    feed = spark.createDataFrame(
        [row, row, row, retry],
        "topic string, kafka_partition int, msg_offset bigint, arrival_ts timestamp, value string")
    assert sorted(r.msg_offset for r in I.news_events(feed).collect()) == [5, 6]


def test_search_feed_values(spark):
    values = ["u1 kw ", "u1 kw", "u1 KW ", "u1  kw ", "u1 kw　", "u1 ", " kw ", "u1 kw extra "]
    feed = spark.createDataFrame(
        [("hot-search", 0, i, dt.datetime(2026, 3, 2), v) for i, v in enumerate(values)],
        "topic string, kafka_partition int, msg_offset bigint, arrival_ts timestamp, value string")
    got = {r.msg_offset: (r.user_name, r.keyword, r.reject_reason)
           for r in I.parse_search_feed(feed).collect()}
    assert got[0] == ("u1", "kw", None)
    assert got[1] == ("u1", "kw", None)
    assert got[2] == ("u1", "KW", None)
    assert got[3][2] == "empty keyword"
    assert got[4] == ("u1", "kw　", None)
    assert got[5][2] == "too few fields"
    assert got[6][2] == "empty user"
    assert got[7] == ("u1", "kw", None)


def test_search_log_lines(spark):
    lines = [
        "2026-03-02\tu1\tkw\tLunport\tandroid\t1.0\r",     # one trailing CR removed
        "2026-03-02\tu1\tkw\t Lunport\tandroid\t1.0\t",    # trailing tab dropped, city kept
        "2026-03-02\tu1\tkw\tLunport\tandroid",            # five fields
        "2026-03-02\tu1\t\tLunport\tandroid\t1.0",         # empty keyword
        "",
        "2026-03-02\tu1\tkw\tLunport\tandroid\t2.0\textra",
        "2026-03-02\tu1\tkw\tLunport\tandroid\t1.0\r\r",   # only one CR removed
    ]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in I.parse_search_log(df).collect()}
    assert got[0].reject_reason is None and got[0].app_version == "1.0"
    assert got[1].reject_reason is None and got[1].city == " Lunport"
    assert got[2].reject_reason == "too few fields"
    assert got[3].reject_reason == "empty keyword"
    assert got[4].reject_reason == "too few fields"
    assert got[5].reject_reason is None and got[5].app_version == "2.0"
    assert got[6].reject_reason is None and got[6].app_version == "1.0\r"


def test_access_log_lines(spark):
    big = str(2 ** 62)
    lines = [
        "1772409930212\tabc\t86064\t10485",
        f"1772409930212\tabc\t{big}\t{big}",
        "1772409930212\tabc\t-\t10485",
        "1772409930212\tabc\t1\t2\textra",
        "1772409930212\tabc\t1",
        "\tabc\t1\t2",
        "1772409930212\t\t1\t2",
        "1772409930212\tabc\t99999999999999999999\t2",
    ]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in I.parse_access_log(df).collect()}
    assert got[0].reject_reason is None and got[0].up_traffic == 86064
    assert got[1].reject_reason is None and got[1].up_traffic == 2 ** 62
    assert got[2].reject_reason == "bad up_traffic"
    assert got[3].reject_reason is None
    assert got[4].reject_reason == "too few fields"
    assert got[5].reject_reason == "bad ts_ms"
    assert got[6].reject_reason == "empty device"
    assert got[7].reject_reason == "bad up_traffic"


def test_ad_click_lines(spark):
    lines = ["20260302 u1", "20260302 u1 ", "20260302  u1", "20260302", "2026030 u1",
             "20260231 u1", "20260302 u1 extra"]
    df = spark.createDataFrame([(i, dt.datetime(2026, 3, 2), l) for i, l in enumerate(lines)],
                               "recv_seq bigint, arrival_ts timestamp, line string")
    got = {r.recv_seq: r for r in I.parse_ad_clicks(df).collect()}
    assert got[0].reject_reason is None and got[0].click_date == dt.date(2026, 3, 2)
    assert got[1].reject_reason is None
    assert got[2].reject_reason == "empty user"
    assert got[3].reject_reason == "too few fields"
    assert got[4].reject_reason == "bad date"
    assert got[5].reject_reason == "bad date"
    assert got[6].reject_reason is None and got[6].user_name == "u1"


def test_ingest_counts_once_per_record(spark, tmp_path):
    row = ("news-access", 0, 5, dt.datetime(2026, 3, 2), "2026-03-02 1772409602148 1 2 s view")
    bad = ("news-access", 0, 6, dt.datetime(2026, 3, 2), "junk")
    feed = spark.createDataFrame(
        [row, row, bad, bad],
        "topic string, kafka_partition int, msg_offset bigint, arrival_ts timestamp, value string")
    out = str(tmp_path / "out")
    counts = I.ingest(feed, "news_log", out)
    assert (counts.records, counts.valid, counts.invalid) == (2, 1, 1)
    assert [(r.msg_offset, str(r.event_date), r.page_id)
            for r in I.read_typed(spark, "news_log", out).collect()] == [(5, "2026-03-02", 2)]
    q = I.read_quarantine(spark, "news_log", out).collect()
    assert [(r.msg_offset, r.value, r.reject_reason) for r in q] == [(6, "junk", "field count")]
    assert I.ingest(feed, "news_log") == counts
    empty = str(tmp_path / "empty")
    assert I.ingest(feed.limit(0), "news_log", empty).records == 0
    assert I.read_typed(spark, "news_log", empty).count() == 0


def test_ingest_reads_its_source_once(spark, sf_small):
    for source in I.FORMATS:
        plan = I.ingest_records(read_table(spark, sf_small, source), source)
        assert plan._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_split_is_linear_in_inner_separators(spark):
    line = "a" + " " * 60_000 + "b"
    start = time.monotonic()
    assert [len(p) for p in _parts(spark, [line] * 20, " ")] == [60_001] * 20
    assert time.monotonic() - start < 20
    assert _parts(spark, ["x\r \r "], " ") == [["x\r", "\r"]]


def test_table_text_keeps_empty_texts_and_carriage_returns(spark, tmp_path):
    rows = [("", 1), ("a\rb", 2), (None, None), ("\"q'", 3)]
    df = spark.createDataFrame(rows, "name string, age int")
    write_table_text(df, str(tmp_path / "t"))
    back = read_table_text(spark, str(tmp_path / "t"), "name string, age int")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_daily_traffic_survives_a_time_out_of_range(spark):
    rows = spark.createDataFrame(
        [("d", 1_772_409_600_000, 1, 2), ("d", 1_772_409_600_000_000_000, 3, 4)],
        "device_id string, ts_ms bigint, up_traffic bigint, down_traffic bigint")
    got = {str(r.day): r.up_traffic for r in device_daily_traffic(rows).collect()}
    assert got == {"2026-03-02": 1, "None": 3}
