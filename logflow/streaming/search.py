"""Streaming hot keywords over the live search feed, and the search feed archive.

Hot keywords are counted per sliding window on arrival time (60 s windows every 10 s by
default, so each search falls in six windows).  Counts are searches, not distinct users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators.ranking import top_n_per_group
from logflow.session import new_output_dir
from logflow.sources.ingest import SEARCH_FEED_ROWS_SQL, search_feed_rows
from logflow.sources.tables import read_stream_table, stream_table_source
from logflow.streaming.archive import replay_into_archive
from logflow.streaming.runner import (
    WindowedJob,
    flush_open_windows,
    read_output,
    run_windowed,
)

# Feed partitions usually run less than this behind each other; later records correct a window.
DEFAULT_DELAY_SECONDS = 600
COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, keyword string, n bigint"
TOP_SCHEMA = "window_start timestamp, keyword string, n bigint, rank int"


def keyword_window_counts(rows: DataFrame, length_seconds: int = 60,
                          slide_seconds: int = 10) -> DataFrame:
    """Searches per (sliding window, keyword)."""
    w = F.window("arrival_ts", f"{length_seconds} seconds", f"{slide_seconds} seconds")
    return rows.groupBy(w.alias("window"), "keyword").agg(F.count(F.lit(1)).alias("n"))


def hot_keyword_counts(rollup: DataFrame) -> DataFrame:
    return rollup.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "keyword", "n")


def hot_keywords(rollup: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most searched keywords per window, ties by keyword, with their rank."""
    counts = rollup.select(F.col("window.start").alias("window_start"), "keyword", "n")
    ranked = top_n_per_group(counts, ["window_start"], [F.desc("n"), F.asc("keyword")], k, "rank")
    return ranked.select("window_start", "keyword", "n", F.col("rank").cast("int"))


def hot_keywords_job(length_seconds: int = 60, slide_seconds: int = 10, k: int = 3,
                     delay_seconds: int = DEFAULT_DELAY_SECONDS) -> WindowedJob:
    return WindowedJob(
        name="hot_keywords",
        raw_table="search_feed",
        rows=lambda raw: search_feed_rows(raw, ["arrival_ts", "keyword"]),
        rollup=lambda rows: keyword_window_counts(rows, length_seconds, slide_seconds),
        outputs={"hot_keyword_counts": hot_keyword_counts,
                 "hot_keywords": lambda r: hot_keywords(r, k)},
        delay_seconds=delay_seconds,
    )


def run_hot_keyword_windows(spark: SparkSession, source: str, out_dir: str,
                            outputs: list[str] | None = None, length_seconds: int = 60,
                            slide_seconds: int = 10, k: int = 3, flush: bool = True,
                            max_files_per_trigger: int | None = None) -> None:
    """Process everything available in the search feed at ``source``, then flush open windows."""
    job = hot_keywords_job(length_seconds, slide_seconds, k)
    raw_stream = read_stream_table(spark, source, "search_feed", max_files_per_trigger)
    run_windowed(spark, job, raw_stream, out_dir, outputs).awaitTermination()
    if flush:
        flush_open_windows(spark, job, out_dir, outputs)


def run_hot_keyword_counts(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "hot-keyword-counts")
    run_hot_keyword_windows(spark, stream_table_source(data_dir, "search_feed"), out,
                            ["hot_keyword_counts"])
    return read_output(spark, out, "hot_keyword_counts", COUNTS_SCHEMA)


def run_hot_keywords(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "hot-keywords")
    run_hot_keyword_windows(spark, stream_table_source(data_dir, "search_feed"), out,
                            ["hot_keywords"])
    return read_output(spark, out, "hot_keywords", TOP_SCHEMA)


# --------------------------------------------------------------------------- archive

def run_search_feed_archive(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Archive the ``search_feed`` table of ``data_dir`` through the stream and read it back."""
    return replay_into_archive(spark, data_dir, "search_feed", out_dir)


# --------------------------------------------------------------------------- DuckDB oracles

_COUNTS = f"""
WITH feed_rows AS ({SEARCH_FEED_ROWS_SQL}),
slots AS (SELECT keyword, (epoch_us(arrival_ts) // 10000000) * 10000000 - k * 10000000 AS s
          FROM feed_rows, range(0, 6) t(k))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end, keyword,
       count(*)::BIGINT AS n
FROM slots GROUP BY ALL
"""

HOT_KEYWORD_COUNTS_SQL = _COUNTS

HOT_KEYWORDS_SQL = f"""
SELECT window_start, keyword, n,
       row_number() OVER (PARTITION BY window_start ORDER BY n DESC, keyword)::INTEGER AS rank
FROM ({_COUNTS}) QUALIFY rank <= 3
"""

SEARCH_FEED_ARCHIVE_SQL = SEARCH_FEED_ROWS_SQL
