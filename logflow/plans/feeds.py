"""Audits of the message feeds: intake per partition, redelivered records and ingest quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.sources.ingest import (
    ACCESS_LOG_ROWS_SQL,
    AD_CLICK_ROWS_SQL,
    NEWS_RECORDS_SQL,
    SEARCH_FEED_RECORDS_SQL,
    SEARCH_LOG_ROWS_SQL,
    ingest,
)
from logflow.sources.tables import FEED_KEYS, read_table

FEEDS = ("news_log", "search_feed")
# Offsets that are put in order together when gaps are searched.
STRETCH = 100_000
RAW_SOURCES = ("news_log", "search_feed", "search_log", "access_log", "ad_click_lines")


def feed_positions(*feeds: DataFrame) -> DataFrame:
    """The position columns and arrival time of every row of the given feeds, stacked."""
    cols = FEED_KEYS + ["arrival_ts"]
    out = feeds[0].select(*cols)
    for f in feeds[1:]:
        out = out.unionByName(f.select(*cols))
    return out


def feed_partition_counts(positions: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets and first and last arrival.

    The distinct count is planned as a first aggregation on (topic, partition, offset), so even a
    partition holding most of the feed is spread over many tasks before the final count.
    """
    return positions.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("msg_offset").alias("records"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def feed_replays(positions: DataFrame) -> DataFrame:
    """Feed records delivered more than once, with their number of copies."""
    copies = positions.groupBy(*FEED_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1)


def feed_gaps(positions: DataFrame) -> DataFrame:
    """Runs of offsets that are missing between the first and last of a (topic, partition).

    Offsets are followed in stretches of ``STRETCH`` numbers, each sorted on its own, and the ends of
    the stretches then tell what is missing between them.  So a single long partition is spread over
    many tasks.  Each run comes with the arrival times of the records around it.
    """
    feed = ["topic", "kafka_partition"]
    offsets = positions.select(*FEED_KEYS, "arrival_ts").distinct().withColumn(
        "_stretch", F.expr(f"msg_offset div {STRETCH}"))

    def runs(rows: DataFrame, within: list[str], start: str, end: str, low: str, high: str) -> DataFrame:
        before = Window.partitionBy(*within).orderBy(start)
        return rows.select(
            *feed, (F.lag(end).over(before) + 1).alias("first_missing"),
            (F.col(start) - 1).alias("last_missing"),
            F.lag(high).over(before).alias("before_ts"), F.col(low).alias("after_ts"))

    inner = runs(offsets, [*feed, "_stretch"], "msg_offset", "msg_offset", "arrival_ts", "arrival_ts")
    ends = offsets.groupBy(*feed, "_stretch").agg(
        F.min("msg_offset").alias("_start"), F.max("msg_offset").alias("_end"),
        F.min_by("arrival_ts", "msg_offset").alias("_low"),
        F.max_by("arrival_ts", "msg_offset").alias("_high"))
    found = inner.unionByName(runs(ends, feed, "_start", "_end", "_low", "_high"))
    return found.where("first_missing <= last_missing").select(
        *feed, "first_missing", "last_missing",
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing"), "before_ts", "after_ts")


def ingest_quality_counts(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Records, valid and invalid counts per raw source, observed during the ingest passes.

    With ``out_dir`` the records of each source are written below it; without it the passes run
    into a no-op sink.  The counts are the same either way.
    """
    rows = []
    for source in RAW_SOURCES:
        c = ingest(read_table(spark, data_dir, source), source,
                   f"{out_dir}/{source}" if out_dir else None)
        rows.append((c.source, c.records, c.valid, c.invalid))
    return spark.createDataFrame(rows, "source string, records bigint, valid bigint, invalid bigint")


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_positions(*[read_table(spark, data_dir, f) for f in FEEDS])


def run_feed_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_partition_counts(_positions(spark, data_dir))


def run_feed_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_replays(_positions(spark, data_dir))


def run_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_gaps(_positions(spark, data_dir))


def run_ingest_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_quality_counts(spark, data_dir)


_POSITIONS = """positions AS (
  SELECT topic, kafka_partition, msg_offset, timezone('UTC', arrival_ts) AS arrival_ts FROM news_log
  UNION ALL
  SELECT topic, kafka_partition, msg_offset, timezone('UTC', arrival_ts) FROM search_feed)"""

FEED_PARTITION_COUNTS_SQL = f"""
WITH {_POSITIONS}
SELECT topic, kafka_partition, count(*)::BIGINT AS rows, count(DISTINCT msg_offset)::BIGINT AS records,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM positions GROUP BY ALL
"""

FEED_REPLAYS_SQL = f"""
WITH {_POSITIONS}
SELECT topic, kafka_partition, msg_offset, count(*)::BIGINT AS copies FROM positions
GROUP BY ALL HAVING count(*) > 1
"""

FEED_GAPS_SQL = f"""
WITH {_POSITIONS},
ordered AS (SELECT topic, kafka_partition, msg_offset, arrival_ts AS before_ts,
                   lead(msg_offset) OVER w AS next_offset, lead(arrival_ts) OVER w AS after_ts
            FROM (SELECT DISTINCT * FROM positions)
            WINDOW w AS (PARTITION BY topic, kafka_partition ORDER BY msg_offset))
SELECT topic, kafka_partition, msg_offset + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - msg_offset - 1 AS missing, before_ts, after_ts
FROM ordered WHERE next_offset > msg_offset + 1
"""

INGEST_QUALITY_COUNTS_SQL = f"""
SELECT 'news_log' AS source, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS valid,
       count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS invalid
FROM (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM ({NEWS_RECORDS_SQL}))
UNION ALL
SELECT 'search_feed', count(*), count(*) FILTER (WHERE reject_reason IS NULL),
       count(*) FILTER (WHERE reject_reason IS NOT NULL)
FROM (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM ({SEARCH_FEED_RECORDS_SQL}))
UNION ALL
SELECT 'search_log', (SELECT count(*) FROM search_log), count(*),
       (SELECT count(*) FROM search_log) - count(*) FROM ({SEARCH_LOG_ROWS_SQL})
UNION ALL
SELECT 'access_log', (SELECT count(*) FROM access_log), count(*),
       (SELECT count(*) FROM access_log) - count(*) FROM ({ACCESS_LOG_ROWS_SQL})
UNION ALL
SELECT 'ad_click_lines', (SELECT count(*) FROM ad_click_lines), count(*),
       (SELECT count(*) FROM ad_click_lines) - count(*) FROM ({AD_CLICK_ROWS_SQL})
"""
