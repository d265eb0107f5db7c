"""Live stream sources: Kafka topics and text sockets, decoded into the raw feed layouts.

The streaming jobs read raw records in the same layout whether the records come from a folder of
feed files or from a live source:

* feed records (``news_log``, ``search_feed``): ``msg_offset, topic, kafka_partition,
  arrival_ts, value``;
* received lines (``ad_click_lines``): ``recv_seq, arrival_ts, line``.

The ``decode_*`` functions map a source's own columns onto those layouts; they are plain column
expressions, so they work on a stream and on a batch read of the same source alike.
The ``read_*`` functions build the streaming DataFrame; nothing connects until a query starts.
The Kafka source needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.session import use_utc


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows -> feed records.  Only the value carries data; the key is ignored.

    The record position (topic, partition, offset) identifies a record, so copies delivered
    twice are recognised downstream; the broker timestamp becomes the arrival time.
    """
    return records.select(
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_feed(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                    starting_offsets: str = "latest",
                    max_offsets_per_trigger: int | None = None,
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """A stream of feed records from ``topics``.

    ``max_offsets_per_trigger`` bounds the size of a micro-batch, so a backlog after downtime is
    worked off in batches of a known size.  Offsets are tracked in the query's checkpoint, so a
    restarted query resumes where it stopped.
    """
    use_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return decode_kafka_records(reader.load())


def decode_socket_lines(lines: DataFrame) -> DataFrame:
    """Socket source rows (``value``, ``timestamp``) -> received lines.

    A socket carries no sequence number, so ``recv_seq`` is null; the receive time is kept.
    """
    return lines.select(
        F.lit(None).cast("bigint").alias("recv_seq"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("line"),
    )


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of text lines read from ``host:port``, with their receive time.

    Spark's socket source keeps no replayable offsets, so a restarted query does not see lines
    sent while it was down; use it for demonstrations and feed production data through Kafka or
    files.
    """
    use_utc(spark)
    raw = (spark.readStream.format("socket").option("host", host).option("port", str(port))
           .option("includeTimestamp", "true").load())
    return decode_socket_lines(raw)
