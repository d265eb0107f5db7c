"""Running windowed streaming jobs whose outputs are exact, complete and restartable.

A windowed job is described by a :class:`WindowedJob`:

* ``rows``    - raw records -> typed rows, one per record;
* ``rollup``  - rows -> counts ``n`` per (window, grouping keys);
* ``outputs`` - counts of whole windows -> the published results (they can rank, count distinct
  values or chain aggregates).

Every micro-batch leaves out records that an earlier batch has counted, and stores its own counts.
A window is published once the newest arrival has passed its end by the job's delay: the counts that
all batches have stored for it are added up and turned into results.  Nothing is dropped for being
late.  A record that arrives after its window was published, because its feed partition runs hours
behind, has the window published again, and readers take the newest version.

Everything is written to folders named after the batch id with overwrite, so a batch replayed after
a failure replaces its own files.  The checkpoint folder records progress, so a restarted job goes
on where it stopped.  When the input is finite, :func:`flush_open_windows` computes the windows that
are still open from the stored counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.sources.ingest import BATCH
from logflow.sources.tables import FEED_KEYS

# Folders of a job besides its outputs and the checkpoint.
COUNTED, COUNTS, PUBLISHED, NEWEST = "_counted", "_counts", "_published", "_newest"


@dataclass(frozen=True)
class WindowedJob:
    """An aggregation over time windows; ``delay_seconds`` is how long windows wait for records."""

    name: str
    raw_table: str
    rows: Callable[[DataFrame], DataFrame]
    rollup: Callable[[DataFrame], DataFrame]
    outputs: Mapping[str, Callable[[DataFrame], DataFrame]]
    delay_seconds: int


def without_earlier(records: DataFrame, earlier: DataFrame, batch_id: int, keys: list[str],
                    span: tuple[int | None, int | None]) -> DataFrame:
    """``records`` without those that batches before ``batch_id`` have written to ``earlier``.

    Copies of a record share its arrival time, so only the ``span`` of arrivals in this batch
    (epoch microseconds) is read.
    """
    low, high = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in span)
    arrival = F.col("arrival_ts")
    earlier = earlier.where((F.col(BATCH) < batch_id) & (arrival.between(low, high) | arrival.isNull()))
    earlier = earlier.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return records.join(earlier, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")


def arrival_span(rows: DataFrame) -> tuple[int | None, int | None]:
    """First and last arrival in epoch microseconds."""
    return tuple(rows.agg(*(f(F.unix_micros("arrival_ts")) for f in (F.min, F.max))).first())


def _merged(counts: DataFrame) -> DataFrame:
    """Counts of all batches added up, with the window as the rollup gave it."""
    keys = [c for c in counts.columns if c not in ("n", BATCH)]
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def _due(counts: DataFrame, batch_id: int, before: int | None, now: int) -> DataFrame:
    """The counts of windows to publish: those complete by ``now`` but not ``before``, and complete
    ones that batch ``batch_id`` has added to."""
    end = F.unix_micros("window.end")
    complete = counts.where(end <= now)
    if before is None:
        return complete
    late = counts.where((F.col(BATCH) == batch_id) & (end <= before)).select("window").distinct()
    if late.isEmpty():
        return complete.where(end > before)
    again = complete.where(end <= before).join(late, "window", "left_semi")
    return complete.where(end > before).unionByName(again)


def _publish(job: WindowedJob, counts: DataFrame, names: list[str],
             folder: Callable[[str], str]) -> None:
    """Write the results of the windows in ``counts``, and which windows they are."""
    merged = _merged(counts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name in names:
            job.outputs[name](merged).write.mode("overwrite").parquet(folder(name))
        merged.select(F.col("window.start").alias("window_start")).distinct().write.mode(
            "overwrite").parquet(folder(PUBLISHED))
    finally:
        merged.unpersist()


def run_windowed(spark: SparkSession, job: WindowedJob, raw_stream: DataFrame, out_dir: str,
                 outputs: list[str] | None = None, available_now: bool = True,
                 processing_time: str | None = None):
    """Start ``job`` on ``raw_stream`` writing under ``out_dir``; returns the streaming query.

    With ``available_now`` the query processes everything available and stops (await it); with
    ``processing_time`` it runs continuously on that trigger interval.
    """
    names = list(outputs or job.outputs)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        part = f"{BATCH}={batch_id}"
        rows = job.rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            span = arrival_span(rows)
            fresh, before = rows, None
            if batch_id:
                before = session.read.parquet(f"{out_dir}/{NEWEST}/{BATCH}={batch_id - 1}").first()[0]
                if span[0] is not None:
                    counted = session.read.parquet(f"{out_dir}/{COUNTED}")
                    fresh = without_earlier(rows, counted, batch_id, FEED_KEYS, span)
            job.rollup(fresh).write.mode("overwrite").parquet(f"{out_dir}/{COUNTS}/{part}")
            fresh.select(*FEED_KEYS, "arrival_ts").write.mode("overwrite").parquet(
                f"{out_dir}/{COUNTED}/{part}")
        finally:
            rows.unpersist()
        newest = max((t for t in (span[1], before) if t is not None), default=None)
        if newest is not None:
            wait = job.delay_seconds * 1_000_000
            counts = session.read.parquet(f"{out_dir}/{COUNTS}").where(F.col(BATCH) <= batch_id)
            due = _due(counts, batch_id, None if before is None else before - wait, newest - wait)
            _publish(job, due, names, lambda name: f"{out_dir}/{name}/closed/{part}")
        session.createDataFrame([(newest,)], "newest bigint").coalesce(1).write.mode(
            "overwrite").parquet(f"{out_dir}/{NEWEST}/{part}")

    writer = (raw_stream.writeStream.foreachBatch(write)
              .option("checkpointLocation", f"{out_dir}/_checkpoint")
              .queryName(f"{job.name}_{out_dir.rsplit('/', 1)[-1]}".replace("-", "_")))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def flush_open_windows(spark: SparkSession, job: WindowedJob, out_dir: str,
                       outputs: list[str] | None = None) -> None:
    """Compute the windows that are not complete yet from the stored counts, and replace the
    ``open`` folder of each output with them."""
    newest = _read(spark, f"{out_dir}/{NEWEST}")
    newest = newest and newest.agg(F.max("newest")).first()[0]
    if newest is not None:
        still_open = F.unix_micros("window.end") > newest - job.delay_seconds * 1_000_000
        _publish(job, spark.read.parquet(f"{out_dir}/{COUNTS}").where(still_open),
                 list(outputs or job.outputs), lambda name: f"{out_dir}/{name}/open")


def read_output(spark: SparkSession, out_dir: str, output: str, schema: str) -> DataFrame:
    """The newest version of every published window of ``output``, and the flushed open windows."""
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    found = spark.createDataFrame([], schema)
    closed, opened = (_read(spark, f"{out_dir}/{output}/{part}", schema) for part in ("closed", "open"))
    if closed is not None:
        windows = _read(spark, f"{out_dir}/{PUBLISHED}/closed").groupBy("window_start").agg(
            F.max(BATCH).alias(BATCH))
        found = closed.join(windows, ["window_start", BATCH], "left_semi").select(*columns)
        if opened is not None:
            opened = opened.join(windows, "window_start", "left_anti")
    return found if opened is None else found.unionByName(opened.select(*columns))


def _read(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet files under ``path``, or nothing if there is no such folder yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(f"{schema}, {BATCH} int")
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
