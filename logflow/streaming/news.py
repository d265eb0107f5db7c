"""Streaming news-site metrics and the news feed archive.

All five per-window metrics - page views, page visitors, registrations, bounced users and
section views - come from one rollup per (window, page, section, user, action): a single read of the
feed, however many metrics are published.  Windows are
tumbling windows on arrival time (the micro-batch interval of a classic news dashboard, 5 s by
default) or, for :data:`PAGE_PV_EVENT_TIME`, one-hour windows on event time that count a view
only when it arrives within the allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.plans.news import ANONYMOUS_USER
from logflow.session import new_output_dir
from logflow.sources.ingest import NEWS_EVENTS_SQL, news_events
from logflow.sources.tables import read_stream_table, stream_table_source
from logflow.streaming.archive import replay_into_archive
from logflow.streaming.runner import (
    WindowedJob,
    flush_open_windows,
    read_output,
    run_windowed,
)

DEFAULT_WINDOW_SECONDS = 5
# Feed partitions usually run less than this behind each other; later records correct a window.
DEFAULT_DELAY_SECONDS = 600

METRIC_SCHEMAS = {
    "page_pv": "window_start timestamp, page_id bigint, pv bigint",
    "page_uv": "window_start timestamp, page_id bigint, uv bigint",
    "registrations": "window_start timestamp, n bigint",
    "bounce_users": "window_start timestamp, n bigint",
    "section_pv": "window_start timestamp, section string, pv bigint",
}


def rollup_by_window(rows: DataFrame, time_col: str = "arrival_ts",
                     window_seconds: int = DEFAULT_WINDOW_SECONDS,
                     keys: list[str] | None = None) -> DataFrame:
    """Event counts per (window, grouping keys, action).

    ``keys`` are taken from page_id, section and user_key (the user id with anonymous as -1);
    by default all three, which serves every metric.  Fewer keys give a smaller state.
    """
    wanted = ROLLUP_KEYS if keys is None else [k for k in ROLLUP_KEYS if k in keys]
    columns = {
        "page_id": F.col("page_id"),
        "section": F.col("section"),
        "user_key": F.coalesce(F.col("user_id"), F.lit(ANONYMOUS_USER)).alias("user_key"),
    }
    return rows.groupBy(
        F.window(time_col, f"{window_seconds} seconds").alias("window"),
        *[columns[k] for k in wanted], "action",
    ).agg(F.count(F.lit(1)).alias("n"))


def _views(rollup: DataFrame) -> DataFrame:
    return rollup.where(F.col("action") == "view")


def page_pv(rollup: DataFrame) -> DataFrame:
    """Views per (window, page); views without a page are not counted."""
    return (_views(rollup).where(F.col("page_id").isNotNull())
            .groupBy(F.col("window.start").alias("window_start"), "page_id")
            .agg(F.sum("n").cast("bigint").alias("pv")))


def page_uv(rollup: DataFrame) -> DataFrame:
    """Distinct viewers per (window, page), all anonymous viewers counting as one."""
    return (_views(rollup).where(F.col("page_id").isNotNull())
            .groupBy(F.col("window.start").alias("window_start"), "page_id")
            .agg(F.countDistinct("user_key").alias("uv")))


def registrations(rollup: DataFrame) -> DataFrame:
    """Register events per window (registrations carry no user, so events are counted)."""
    return (rollup.where(F.col("action") == "register")
            .groupBy(F.col("window.start").alias("window_start"))
            .agg(F.sum("n").cast("bigint").alias("n")))


def bounce_users(rollup: DataFrame) -> DataFrame:
    """Per window with views, the number of users with exactly one view (0 when none)."""
    per_user = (_views(rollup)
                .groupBy(F.col("window.start").alias("window_start"), "user_key")
                .agg(F.sum("n").alias("views")))
    return per_user.groupBy("window_start").agg(F.count_if(F.col("views") == 1).alias("n"))


def section_pv(rollup: DataFrame) -> DataFrame:
    """Views per (window, section); a null section is its own group."""
    return (_views(rollup)
            .groupBy(F.col("window.start").alias("window_start"), "section")
            .agg(F.sum("n").cast("bigint").alias("pv")))


METRICS = {
    "page_pv": page_pv,
    "page_uv": page_uv,
    "registrations": registrations,
    "bounce_users": bounce_users,
    "section_pv": section_pv,
}

ROLLUP_KEYS = ["page_id", "section", "user_key"]
# Grouping keys and the action each metric reads from the rollup.
METRIC_KEYS = {
    "page_pv": ["page_id"],
    "page_uv": ["page_id", "user_key"],
    "registrations": [],
    "bounce_users": ["user_key"],
    "section_pv": ["section"],
}
METRIC_ACTION = {
    "page_pv": "view",
    "page_uv": "view",
    "registrations": "register",
    "bounce_users": "view",
    "section_pv": "view",
}
# Event columns behind each rollup key.
KEY_COLUMNS = {"page_id": ["page_id"], "section": ["section"], "user_key": ["user_id"]}


def news_metrics_job(window_seconds: int = DEFAULT_WINDOW_SECONDS,
                     delay_seconds: int = DEFAULT_DELAY_SECONDS,
                     metrics: list[str] | None = None) -> WindowedJob:
    """The arrival-time window metrics (all five by default) as one windowed job.

    Batches carry only the actions and columns the chosen metrics read, and the rollup groups only
    by their keys, so a single metric stores far fewer counts than all five.
    The metric set is part of the job: a checkpoint folder serves one set.
    """
    names = list(metrics or METRICS)
    keys = sorted({k for m in names for k in METRIC_KEYS[m]}, key=ROLLUP_KEYS.index)
    actions = sorted({METRIC_ACTION[m] for m in names})
    columns = ["arrival_ts", "action", *[c for k in keys for c in KEY_COLUMNS[k]]]
    keep = F.col("action").isin(*actions)
    return WindowedJob(
        name="news_metrics",
        raw_table="news_log",
        rows=lambda raw: news_events(raw, columns).where(keep),
        rollup=lambda rows: rollup_by_window(rows, "arrival_ts", window_seconds, keys),
        outputs={m: METRICS[m] for m in names},
        delay_seconds=delay_seconds,
    )


def _within_lateness(max_lateness_seconds: int):
    lag = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    return lag <= F.lit(max_lateness_seconds * 1_000_000)


def page_pv_event_time_job(window_seconds: int = 3600,
                           max_lateness_seconds: int = 600) -> WindowedJob:
    """Views per page per event-time window, counting only views within the allowed lateness.

    The rule compares the two times of each record, so the result depends neither on how the input
    is cut into batches nor on other records.  A window is complete when arrivals have passed its
    end by the allowed lateness; an event dated ahead of its time changes nothing for the others.
    """
    timely = ((F.col("action") == "view") & F.col("page_id").isNotNull()
              & _within_lateness(max_lateness_seconds))
    columns = ["arrival_ts", "event_ts", "page_id", "action"]

    def rollup(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.window("event_ts", f"{window_seconds} seconds").alias("window"),
                            "page_id").agg(F.count(F.lit(1)).alias("n"))

    def pv(rolled: DataFrame) -> DataFrame:
        return rolled.select(F.col("window.start").alias("window_start"), "page_id",
                             F.col("n").alias("pv"))

    return WindowedJob(
        name="page_pv_event_time",
        raw_table="news_log",
        rows=lambda raw: news_events(raw, columns).where(timely),
        rollup=rollup,
        outputs={"page_pv_event_time": pv},
        delay_seconds=max_lateness_seconds,
    )


def run_news_window_metrics(spark: SparkSession, source: str, out_dir: str,
                            metrics: list[str] | None = None,
                            window_seconds: int = DEFAULT_WINDOW_SECONDS,
                            delay_seconds: int = DEFAULT_DELAY_SECONDS, flush: bool = True,
                            max_files_per_trigger: int | None = None) -> None:
    """Process everything available in the news feed at ``source`` and stop.

    ``source`` is a folder receiving feed files (or one file).  Closed windows are written as
    they close; with ``flush`` the still-open windows are then added.
    """
    job = news_metrics_job(window_seconds, delay_seconds, metrics)
    raw_stream = read_stream_table(spark, source, "news_log", max_files_per_trigger)
    run_windowed(spark, job, raw_stream, out_dir, metrics).awaitTermination()
    if flush:
        flush_open_windows(spark, job, out_dir, metrics)


def read_news_metric(spark: SparkSession, out_dir: str, metric: str) -> DataFrame:
    return read_output(spark, out_dir, metric, METRIC_SCHEMAS[metric])


def run_news_metric(spark: SparkSession, data_dir: str, metric: str,
                    out_dir: str | None = None) -> DataFrame:
    """Replay the ``news_log`` table of ``data_dir`` as a stream and return one metric."""
    out = out_dir or new_output_dir(spark, metric)
    run_news_window_metrics(spark, stream_table_source(data_dir, "news_log"), out, [metric])
    return read_news_metric(spark, out, metric)


def run_page_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_news_metric(spark, data_dir, "page_pv")


def run_page_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_news_metric(spark, data_dir, "page_uv")


def run_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_news_metric(spark, data_dir, "registrations")


def run_bounce_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_news_metric(spark, data_dir, "bounce_users")


def run_section_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_news_metric(spark, data_dir, "section_pv")


def run_news_metrics_stream(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """All five metrics from one streaming query, returned as one long table.

    Columns: metric, window_start, page_id (page metrics), section (section views), value.
    """
    out = out_dir or new_output_dir(spark, "news-metrics")
    run_news_window_metrics(spark, stream_table_source(data_dir, "news_log"), out)
    parts = []
    for metric in METRICS:
        df = read_news_metric(spark, out, metric)
        value = [c for c in df.columns if c in ("pv", "uv", "n")][0]
        parts.append(df.select(
            F.lit(metric).alias("metric"), "window_start",
            (F.col("page_id") if "page_id" in df.columns else F.lit(None).cast("bigint"))
            .alias("page_id"),
            (F.col("section") if "section" in df.columns else F.lit(None).cast("string"))
            .alias("section"),
            F.col(value).cast("bigint").alias("value")))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def run_page_pv_event_time(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           window_seconds: int = 3600,
                           max_lateness_seconds: int = 600) -> DataFrame:
    """Replay the news feed as a stream and return views per page per event-time window."""
    out = out_dir or new_output_dir(spark, "page-pv-event-time")
    source = stream_table_source(data_dir, "news_log")
    job = page_pv_event_time_job(window_seconds, max_lateness_seconds)
    run_windowed(spark, job, read_stream_table(spark, source, "news_log"), out).awaitTermination()
    flush_open_windows(spark, job, out)
    return read_output(spark, out, "page_pv_event_time",
                       "window_start timestamp, page_id bigint, pv bigint")


# --------------------------------------------------------------------------- archive

def run_news_stream_archive(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Archive the ``news_log`` table of ``data_dir`` through the streaming archive and read it."""
    return replay_into_archive(spark, data_dir, "news_log", out_dir)


# --------------------------------------------------------------------------- DuckDB oracles

_EV = f"events AS ({NEWS_EVENTS_SQL})"
_W5 = "make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000)"

PAGE_PV_SQL = f"""
WITH {_EV}
SELECT {_W5} AS window_start, page_id, count(*)::BIGINT AS pv FROM events
WHERE action = 'view' AND page_id IS NOT NULL GROUP BY ALL
"""

PAGE_UV_SQL = f"""
WITH {_EV}
SELECT {_W5} AS window_start, page_id, count(DISTINCT coalesce(user_id, -1))::BIGINT AS uv
FROM events WHERE action = 'view' AND page_id IS NOT NULL GROUP BY ALL
"""

REGISTRATIONS_SQL = f"""
WITH {_EV}
SELECT {_W5} AS window_start, count(*)::BIGINT AS n FROM events WHERE action = 'register'
GROUP BY ALL
"""

BOUNCE_USERS_SQL = f"""
WITH {_EV},
per_user AS (SELECT {_W5} AS window_start, coalesce(user_id, -1) AS user_key, count(*) AS views
             FROM events WHERE action = 'view' GROUP BY ALL)
SELECT window_start, count(*) FILTER (WHERE views = 1)::BIGINT AS n FROM per_user GROUP BY ALL
"""

SECTION_PV_SQL = f"""
WITH {_EV}
SELECT {_W5} AS window_start, section, count(*)::BIGINT AS pv FROM events WHERE action = 'view'
GROUP BY ALL
"""

PAGE_PV_EVENT_TIME_SQL = f"""
WITH {_EV}
SELECT make_timestamp((epoch_us(event_ts) // 3600000000) * 3600000000) AS window_start, page_id,
       count(*)::BIGINT AS pv
FROM events WHERE action = 'view' AND page_id IS NOT NULL
  AND epoch_us(arrival_ts) - epoch_us(event_ts) <= 600000000
GROUP BY ALL
"""

NEWS_STREAM_ARCHIVE_SQL = NEWS_EVENTS_SQL
