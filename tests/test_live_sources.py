"""Decoding of live-source rows into the raw feed layouts, and the jobs run on decoded rows.

No broker or socket is contacted: the rows below are made up for the tests in the shape the Kafka
and socket sources deliver, and go through the same decoding the live readers apply.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from logflow.sources.ingest import news_events, parse_ad_clicks, REASON
from logflow.sources.live import decode_kafka_records, decode_socket_lines
from logflow.sources.tables import SCHEMAS, read_stream_table
from logflow.streaming.ads import start_blacklist_filter_on

KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")
T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def _schema_of(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _declared(spark, table):
    return _schema_of(spark.createDataFrame([], SCHEMAS[table]))


def test_kafka_records_decode_to_the_feed_layout(spark):
    # Made-up news records: one view, one copy of it delivered again, and one unreadable value.
    rows = [
        (None, b"2024-05-01 1714564798000 17 3 news view", "news", 0, 5, T0, 0),
        (b"k", b"2024-05-01 1714564798000 17 3 news view", "news", 0, 5, T0, 0),
        (None, b"not a record", "news", 1, 9, T0, 0),
    ]
    decoded = decode_kafka_records(spark.createDataFrame(rows, KAFKA_SCHEMA))
    assert _schema_of(decoded) == _declared(spark, "news_log")
    got = decoded.orderBy("kafka_partition", "msg_offset").collect()
    assert [(r.topic, r.kafka_partition, r.msg_offset, r.value) for r in got] == [
        ("news", 0, 5, "2024-05-01 1714564798000 17 3 news view"),
        ("news", 0, 5, "2024-05-01 1714564798000 17 3 news view"),
        ("news", 1, 9, "not a record"),
    ]
    events = news_events(decoded).collect()
    assert [(e.user_id, e.page_id, e.section, e.action) for e in events] == [
        (17, 3, "news", "view")]


def test_socket_lines_decode_and_feed_the_blacklist_filter(spark):
    # Made-up click lines as the socket source delivers them: value and receive time.
    rows = [("20240501 alice", T0), ("20240501 bob", T0), ("bad", T0), ("20240502 carol", T0)]
    lines = decode_socket_lines(spark.createDataFrame(rows, "value string, timestamp timestamp"))
    assert _schema_of(lines) == _declared(spark, "ad_click_lines")
    reasons = {r.line: r[REASON] for r in parse_ad_clicks(lines).collect()}
    assert reasons["bad"] is not None and reasons["20240501 alice"] is None

    # The same decoded layout drives the streaming filter: replay the lines from files.
    src = tempfile.mkdtemp(prefix="socket-lines-")
    out = tempfile.mkdtemp(prefix="socket-filter-")
    lines.write.mode("overwrite").parquet(os.path.join(src, "part"))
    stream = spark.readStream.schema(SCHEMAS["ad_click_lines"]).parquet(os.path.join(src, "part"))
    blacklist = spark.createDataFrame([("bob", True, T0), ("carol", False, T0)],
                                      "user_name string, blocked boolean, listed_at timestamp")
    start_blacklist_filter_on(stream, blacklist, out, available_now=True).awaitTermination()
    passed = {r.line for r in spark.read.parquet(os.path.join(out, "passed")).collect()}
    assert passed == {"20240501 alice", "20240502 carol"}


def test_socket_reader_builds_the_line_layout_without_connecting(spark):
    from logflow.sources.live import read_socket_lines
    lines = read_socket_lines(spark, "localhost", 9)
    assert lines.isStreaming
    assert _schema_of(lines) == _declared(spark, "ad_click_lines")


def test_a_stream_reads_files_and_folders_of_any_store(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="feed-folder-")
    path = os.path.join(sf_small, "ad_blacklist.parquet")
    table = spark.read.parquet(path)
    table.write.parquet(os.path.join(folder, "table"))
    for source in (path, f"file://{path}", os.path.join(folder, "table"), f"file://{folder}/table"):
        out = tempfile.mkdtemp(prefix="feed-copy-")
        stream = read_stream_table(spark, source, "ad_blacklist")
        (stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{out}/c")
         .start(f"{out}/rows").awaitTermination())
        assert spark.read.parquet(f"{out}/rows").count() == table.count()
