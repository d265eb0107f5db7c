"""Ingest jobs: raw log tables in, typed tables and quarantines out.

Each job parses its source in one pass (see ``logflow.sources.ingest`` for the rules), writes the
typed rows - the news events partitioned by event date - beside the quarantined records with their
reason, and returns the typed rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logflow.session import new_output_dir
from logflow.sources.ingest import (
    ACCESS_LOG_ROWS_SQL,
    NEWS_EVENTS_SQL,
    SEARCH_FEED_ROWS_SQL,
    SEARCH_LOG_ROWS_SQL,
    ingest,
    read_typed,
)
from logflow.sources.tables import read_table


def run_ingest(spark: SparkSession, data_dir: str, source: str, out_dir: str | None = None,
               mode: str = "errorifexists") -> DataFrame:
    """Ingest raw table ``source`` into ``out_dir`` and return its typed rows."""
    out = out_dir or new_output_dir(spark, f"ingest-{source}")
    ingest(read_table(spark, data_dir, source), source, out, mode)
    return read_typed(spark, source, out)


def run_ingest_news_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ingest(spark, data_dir, "news_log")


def run_ingest_search_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ingest(spark, data_dir, "search_feed")


def run_ingest_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ingest(spark, data_dir, "search_log")


def run_ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ingest(spark, data_dir, "access_log")


INGEST_NEWS_LOG_SQL = NEWS_EVENTS_SQL
INGEST_SEARCH_FEED_SQL = SEARCH_FEED_ROWS_SQL
INGEST_SEARCH_LOG_SQL = SEARCH_LOG_ROWS_SQL
INGEST_ACCESS_LOG_SQL = ACCESS_LOG_ROWS_SQL
