"""Streaming ad-click jobs: blacklist filtering and click ingestion.

Clicks arrive as text lines; the blacklist is a fixed table joined to every micro-batch.  The
joins are stateless, so the file sink's commit log alone makes the output exactly-once across
stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators.joins import broadcast_if_small
from logflow.plans.ads import blocked_users
from logflow.session import new_output_dir
from logflow.sources.ingest import (
    AD_CLICK_ROWS_SQL,
    REASON,
    parse_ad_clicks,
)
from logflow.sources.tables import read_stream_table, read_table, stream_table_source
from logflow.streaming.archive import replay_into_archive

PASSED_COLUMNS = ["recv_seq", "arrival_ts", "line"]


def filter_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Valid click lines, unchanged, whose user is not blocked (batch or stream input)."""
    parsed = parse_ad_clicks(clicks).where(F.col(REASON).isNull())
    blocked = broadcast_if_small(blocked_users(blacklist))
    return parsed.join(blocked, "user_name", "left_anti").select(*PASSED_COLUMNS)


def _start_file_sink(df: DataFrame, out_dir: str, name: str, available_now: bool):
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(f"{out_dir}/{name}")


def start_blacklist_filter(spark: SparkSession, source: str, blacklist: DataFrame, out_dir: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start filtering the click stream at ``source`` into ``out_dir/passed``."""
    clicks = read_stream_table(spark, source, "ad_click_lines", max_files_per_trigger)
    return start_blacklist_filter_on(clicks, blacklist, out_dir, available_now)


def start_blacklist_filter_on(clicks: DataFrame, blacklist: DataFrame, out_dir: str,
                              available_now: bool = False):
    """Start filtering any stream of received click lines (files, a socket, a topic decoded
    with :mod:`logflow.sources.live`) into ``out_dir/passed``."""
    return _start_file_sink(filter_blacklisted(clicks, blacklist), out_dir, "passed",
                            available_now)


def run_blacklist_filter(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "blacklist-filter")
    blacklist = read_table(spark, data_dir, "ad_blacklist")
    start_blacklist_filter(spark, stream_table_source(data_dir, "ad_click_lines"), blacklist,
                           out).awaitTermination()
    return spark.read.parquet(f"{out}/passed").select(*PASSED_COLUMNS)


def run_ingest_ad_clicks(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Parse the ``ad_click_lines`` table as a stream; bad lines go to the quarantine."""
    return replay_into_archive(spark, data_dir, "ad_click_lines", out_dir)


INGEST_AD_CLICKS_SQL = f"""
SELECT recv_seq, arrival_ts, click_date, user_name FROM ({AD_CLICK_ROWS_SQL})
"""

BLACKLIST_FILTER_SQL = f"""
WITH clicks AS ({AD_CLICK_ROWS_SQL}),
blocked AS (SELECT DISTINCT user_name FROM ad_blacklist WHERE blocked)
SELECT recv_seq, arrival_ts, line FROM clicks
WHERE user_name NOT IN (SELECT user_name FROM blocked)
"""
