"""Declared schemas of the raw input tables and readers for batch and streaming use.

Raw inputs are read with a declared schema rather than an inferred one, so that a file with a
drifting layout fails at the scan instead of producing silently different columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logflow.session import table_path, use_utc

# Message feeds: one text value per record with its feed position and arrival time.
FEED_SCHEMA = (
    "msg_offset bigint, topic string, kafka_partition int, arrival_ts timestamp, value string"
)
# Text log files: one row per line.
LINE_FILE_SCHEMA = "file_name string, line_no bigint, line string"
# Lines received over a socket, in receive order.
SOCKET_LINE_SCHEMA = "recv_seq bigint, arrival_ts timestamp, line string"

SCHEMAS = {
    "news_log": FEED_SCHEMA,
    "search_feed": FEED_SCHEMA,
    "search_log": LINE_FILE_SCHEMA,
    "access_log": LINE_FILE_SCHEMA,
    "text_lines": LINE_FILE_SCHEMA,
    "ad_click_lines": SOCKET_LINE_SCHEMA,
    "ad_blacklist": "user_name string, blocked boolean, listed_at timestamp",
    "student_info": "name string, age bigint",
    "student_score": "name string, score bigint",
}

# Feed records are identified by their position in the feed; copies share all three.
FEED_KEYS = ["topic", "kafka_partition", "msg_offset"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema (when it has one)."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_source_path(path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The file source watches a folder or a glob pattern.  A table may also be a single file, and it may
    lie in a store that only Spark reads, where a file is not told from a folder here.  So anything
    but a local folder is turned into a glob that matches only itself, which suits both.
    """
    stripped = path.rstrip("/")
    return stripped if os.path.isdir(stripped) else f"{stripped[:-1]}[{stripped[-1]}]"


def read_stream_table(
    spark: SparkSession,
    source: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files of raw table ``name`` under ``source`` as a stream.

    ``source`` is a folder that receives new files over time (or a single file, replayed once).
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(source))


def stream_table_source(data_dir: str, name: str) -> str:
    """The stream source path of table ``name`` stored in ``data_dir``."""
    return table_path(data_dir, name)
