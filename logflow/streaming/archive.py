"""Archives of live sources: every record once, parsed, with a quarantine.

Each micro-batch is parsed in one pass and written to a folder named after the batch id.  A batch
that is replayed after a failure replaces its own folder.  Feed records can be delivered again in
a later batch, so records that an earlier batch holds are left out.  No watermark is involved: a
record counts however far its partition runs behind the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.columns import utc_date
from logflow.session import new_output_dir
from logflow.sources.ingest import (
    AD_CLICK_ROWS_SQL,
    BATCH,
    FORMATS,
    NEWS_RECORDS_SQL,
    SEARCH_FEED_RECORDS_SQL,
    STATUS,
    VALID,
    ingest_records,
    read_records,
    read_typed,
    write_records,
)
from logflow.sources.tables import read_stream_table, stream_table_source
from logflow.streaming.runner import arrival_span, without_earlier


def start_archive(stream: DataFrame, source: str, out_dir: str, available_now: bool = True,
                  processing_time: str | None = None):
    """Start archiving ``stream`` under ``out_dir``; returns the streaming query.

    ``stream`` has the raw columns of ``source`` (a key of ``logflow.sources.ingest.FORMATS``) and
    may come from files, a topic or a socket.  With ``processing_time`` the query runs on that
    interval; otherwise it stops when all available input is archived, or runs on without pause
    if ``available_now`` is false.  Read the archive with ``read_typed`` and ``read_quarantine``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/{BATCH}={batch_id}"
        if not batch_id or not FORMATS[source].dedupe_keys:
            write_records(ingest_records(batch, source), source, target, "overwrite")
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # its time span is looked up first
        try:
            earlier = read_records(batch.sparkSession, source, out_dir)
            fresh = without_earlier(ingest_records(batch, source), earlier, batch_id,
                                    FORMATS[source].dedupe_keys, arrival_span(batch))
            write_records(fresh, source, target, "overwrite")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{out_dir}/_checkpoint")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_archives(streams: Mapping[str, DataFrame], out_dir: str,
                 processing_time: str | None = None) -> None:
    """Archive several live sources at once, each in the folder of ``out_dir`` named after it.

    Returns when all available input is archived; with ``processing_time`` the program runs on.  When
    one source fails, the others are stopped and its error is raised.  A program started again on
    the same folder goes on where every source stopped.
    """
    queries = []
    try:
        for source, stream in streams.items():
            queries.append(start_archive(stream, source, f"{out_dir}/{source}",
                                         processing_time=processing_time))
        while running := [q for q in queries if q.isActive]:
            for query in running:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def archive_counts(spark: SparkSession, sources: list[str], out_dir: str) -> DataFrame:
    """Per source and UTC day of arrival: records received, archived and set aside."""
    def counts(source: str) -> DataFrame:
        valid = F.col(STATUS) == VALID
        day = utc_date(F.col("arrival_ts")).alias("arrival_date")
        return read_records(spark, source, f"{out_dir}/{source}").groupBy(
            F.lit(source).alias("source"), day).agg(
            F.count(F.lit(1)).alias("records"), F.count_if(valid).alias("archived"),
            F.count_if(~valid).alias("quarantined"))

    return reduce(DataFrame.unionByName, map(counts, sources))


LIVE_SOURCES = ["news_log", "search_feed", "ad_click_lines"]


def run_live_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive both message feeds and the ad clicks in one program and account for their records."""
    out = out_dir or new_output_dir(spark, "live-archive")
    run_archives({s: read_stream_table(spark, stream_table_source(data_dir, s), s)
                  for s in LIVE_SOURCES}, out)
    return archive_counts(spark, LIVE_SOURCES, out)


def replay_into_archive(spark: SparkSession, data_dir: str, source: str,
                        out_dir: str | None = None) -> DataFrame:
    """Archive raw table ``source`` of ``data_dir`` as a stream and return its typed rows."""
    out = out_dir or new_output_dir(spark, f"archive-{source}")
    stream = read_stream_table(spark, stream_table_source(data_dir, source), source)
    start_archive(stream, source, out).awaitTermination()
    return read_typed(spark, source, out)


LIVE_ARCHIVE_SQL = f"""
WITH records AS (
  SELECT DISTINCT 'news_log' AS source, topic, kafka_partition, msg_offset, arrival_ts,
         reject_reason IS NULL AS valid FROM ({NEWS_RECORDS_SQL})
  UNION ALL
  SELECT DISTINCT 'search_feed', topic, kafka_partition, msg_offset, arrival_ts,
         reject_reason IS NULL FROM ({SEARCH_FEED_RECORDS_SQL})
  UNION ALL
  SELECT 'ad_click_lines', NULL, NULL, c.recv_seq, timezone('UTC', c.arrival_ts), v.recv_seq IS NOT NULL
  FROM ad_click_lines c LEFT JOIN ({AD_CLICK_ROWS_SQL}) v ON c.recv_seq = v.recv_seq)
SELECT source, CAST(arrival_ts AS DATE) AS arrival_date, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE valid)::BIGINT AS archived,
       count(*) FILTER (WHERE NOT valid)::BIGINT AS quarantined
FROM records GROUP BY ALL
"""
