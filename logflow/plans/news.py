"""News-site reports over the typed news events (one row per valid feed record).

Anonymous viewers (null ``user_id``) are counted as one user, -1, wherever users are counted,
so all anonymous views of a page or a day add at most one visitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.functions.columns import utc_date
from logflow.operators.ranking import add_global_position
from logflow.operators.sampling import hash_sample
from logflow.sources.ingest import NEWS_EVENTS_SQL, news_events
from logflow.sources.tables import FEED_KEYS, read_table

ANONYMOUS_USER = -1
# HyperLogLog sketch sizes (log2 of the bucket count): relative standard error about
# 1.04 / sqrt(2^k), so 0.8 % per page and day and 0.4 % per day.
PAGE_UV_LG_K = 14
DAY_UV_LG_K = 16
# Feed records that one task de-duplicates or groups, about; a large feed gets more tasks.
TASK_ROWS = 500_000


def user_key() -> Column:
    """The user id with anonymous viewers folded into one user, -1."""
    return F.coalesce(F.col("user_id"), F.lit(ANONYMOUS_USER)).alias("user_key")


def views(events: DataFrame) -> DataFrame:
    return events.where(F.col("action") == "view")


def overall_uv(events: DataFrame) -> DataFrame:
    """One row: views, distinct visitors (anonymous as one) and distinct known visitors.

    One aggregation per user id (anonymous views as the null group, combined map-side) feeds
    all three figures: known visitors are the non-null ids, and the anonymous group adds one
    visitor unless a real user already has the id it is folded into.
    """
    per_user = views(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    known = F.count("user_id")
    anonymous_extra = F.when(
        F.max(F.col("user_id").isNull())
        & ~F.coalesce(F.max(F.col("user_id") == ANONYMOUS_USER), F.lit(False)), 1).otherwise(0)
    return per_user.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("pv"),
        (known + anonymous_extra).alias("uv"),
        known.alias("known_uv"),
    )


def top_pages(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages with the most views (ties by page id), with their distinct visitors."""
    per_page = (views(events).where(F.col("page_id").isNotNull())
                .groupBy("page_id").agg(F.count(F.lit(1)).alias("pv"),
                                        F.countDistinct(user_key()).alias("uv")))
    return per_page.orderBy(F.desc("pv"), F.asc("page_id")).limit(k)


def _daily_user_views(events: DataFrame) -> DataFrame:
    return views(events).groupBy("event_date", user_key()).agg(
        F.count(F.lit(1)).alias("n"), F.min("page_id").alias("page_id"))


def news_daily_report(events: DataFrame) -> DataFrame:
    """Per event date: views, visitors, registrations, bounced users and distinct pages.

    One pass over the events: a grouping-sets aggregation counts views and registrations per
    (day, user) and per (day, page) at once - Spark expands each event into both sets before
    the map-side partial aggregation, so the feed is read and de-duplicated once and the shuffle
    carries combined rows.  A second aggregation per day derives everything from those counts:
    visitors are users with views, bounced users those with exactly one, pages the non-null
    pages with views.  Nothing is collected into lists, so a hot user or page costs no more.
    """
    is_view = F.col("action") == "view"
    counted = (events.select("event_date", user_key(), "page_id", "action")
               .groupingSets([["event_date", "user_key"], ["event_date", "page_id"]],
                             "event_date", "user_key", "page_id")
               .agg(F.count_if(is_view).alias("views"),
                    F.count_if(F.col("action") == "register").alias("registers"),
                    F.grouping("page_id").alias("_per_user")))
    per_user = F.col("_per_user") == 1
    per_page = (F.col("_per_user") == 0) & F.col("page_id").isNotNull()
    return counted.groupBy("event_date").agg(
        F.sum(F.when(per_user, F.col("views"))).alias("pv"),
        F.count_if(per_user & (F.col("views") > 0)).alias("uv"),
        F.sum(F.when(per_user, F.col("registers"))).alias("registrations"),
        F.count_if(per_user & (F.col("views") == 1)).alias("bounces"),
        F.count_if(per_page & (F.col("views") > 0)).alias("pages"),
    )


def single_view_users(events: DataFrame) -> DataFrame:
    """Per day, the users (anonymous as -1) with exactly one view, and the page they viewed."""
    per_user = _daily_user_views(events).where(F.col("n") == 1)
    return per_user.select("event_date", F.col("user_key").alias("user_id"), "page_id")


def user_daily_activity(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per known user and day: views, distinct pages and sections, first and last event time.

    Views are grouped by page and by section first, so a busy user is spread over tasks.  With
    ``tasks``, so many tasks share each grouping, which bounds the memory of one.
    """
    def dealt(rows: DataFrame, *keys: str) -> DataFrame:
        return (rows.repartition(tasks, *keys) if tasks else rows).groupBy(*keys)

    known = views(events).where(F.col("user_id").isNotNull())
    day = ["event_date", "user_id"]
    pages = F.struct(F.lit(True).alias("by_page"), "page_id", F.lit(None).cast("string").alias("section"))
    sections = F.struct(F.lit(False).alias("by_page"), F.lit(None).cast("bigint").alias("page_id"), "section")
    seen = known.select(*day, "event_ts", F.inline(F.array(pages, sections)))
    seen = dealt(seen, *day, "by_page", "page_id", "section").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    return dealt(seen, *day).agg(
        F.sum(F.when(F.col("by_page"), F.col("n"))).alias("views"),
        F.count("page_id").alias("pages"),
        F.count("section").alias("sections"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def page_section_views(events: DataFrame) -> DataFrame:
    """Views per (section, page), the section total on every row and the rank in the section.

    Pages of all sections are placed in one order, and a page's rank is its position less that of
    its section's first page.  So a section with most of the pages is ranked by many tasks.
    """
    per_page = (views(events).where(F.col("page_id").isNotNull() & F.col("section").isNotNull())
                .groupBy("section", "page_id").agg(F.count(F.lit(1)).alias("pv")))
    placed = add_global_position(
        per_page, [F.asc("section"), F.desc("pv"), F.asc("page_id")], "_pos")
    sections = placed.groupBy("section").agg(
        F.sum("pv").cast("bigint").alias("section_pv"), F.min("_pos").alias("_first"))
    ranked = placed.join(sections, "section").select(
        "section", "page_id", "pv", "section_pv",
        (F.col("_pos") - F.col("_first") + 1).cast("int").alias("rank_in_section"),
    )
    return ranked.orderBy(F.desc("section_pv"), F.asc("section"), F.asc("rank_in_section"))


def section_daily_share(events: DataFrame) -> DataFrame:
    """Per (day, section): views, the day's views and the section's share of them."""
    per_section = views(events).groupBy("event_date", "section").agg(
        F.count(F.lit(1)).alias("pv"))
    day_pv = F.sum("pv").over(Window.partitionBy("event_date")).cast("bigint")
    shared = per_section.select("event_date", "section", "pv", day_pv.alias("day_pv"))
    return (shared.withColumn("share", F.col("pv").cast("double") / F.col("day_pv"))
            .orderBy(F.desc("day_pv"), F.asc("event_date"), F.desc("pv"), F.asc("section")))


SESSION_GAP_MINUTES = 30


def user_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits of known users: their views cut into sessions wherever the time to the next view
    exceeds ``gap_minutes``.  One row per session with its first and last view time, length,
    views and distinct pages.

    Views are first combined per (user, time bucket one gap wide): views in one bucket are less
    than a gap apart, so they always share a session, and the combining happens map-side.  The
    buckets are then merged by a session window whose gap runs from each bucket's last view,
    so a user with a huge number of views ships one row per active bucket, not one per view.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    micros = F.unix_micros("event_ts")
    bucket = ((micros - F.pmod(micros, F.lit(gap_us))) / F.lit(gap_us)).cast("bigint")
    known = views(events).where(F.col("user_id").isNotNull())
    buckets = known.groupBy("user_id", bucket.alias("_bucket")).agg(
        F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"),
        F.count(F.lit(1)).alias("_views"), F.collect_set("page_id").alias("_pages"))
    reach_us = F.unix_micros("_last") - F.unix_micros("_first") + F.lit(gap_us)
    reach = F.make_interval(secs=(reach_us.cast("decimal(20,0)") / F.lit(1_000_000))
                            .cast("decimal(18,6)"))
    sessions = buckets.groupBy("user_id", F.session_window("_first", reach).alias("_s")).agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_views").alias("views"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_pages")))).cast("bigint")
        .alias("pages"))
    duration = F.expr("(unix_micros(session_end) - unix_micros(session_start)) div 1000")
    return sessions.select("user_id", "session_start", "session_end",
                           duration.alias("duration_ms"), "views", "pages")


def session_daily_report(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, their views, single-view sessions and the mean
    session length in milliseconds - the visit-level counterpart of the daily news report."""
    return sessions.groupBy(utc_date(F.col("session_start")).alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("views").alias("views"),
        F.count_if(F.col("views") == 1).alias("single_view_sessions"),
        F.round(F.avg("duration_ms"), 3).alias("avg_duration_ms"),
    )


def news_arrival_lag(events: DataFrame, max_lateness_ms: int = 600_000) -> DataFrame:
    """Delivery delay of the news feed per (topic, partition, arrival hour): records, the
    smallest, largest and mean delay of arrival after the event time in milliseconds, and the
    records later than ``max_lateness_ms`` - the figures to size watermarks from."""
    lag_us = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    lag_ms = F.expr("(unix_micros(arrival_ts) - unix_micros(event_ts)) div 1000")
    return events.groupBy("topic", "kafka_partition",
                          F.date_trunc("hour", "arrival_ts").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min(lag_ms).alias("min_lag_ms"),
        F.max(lag_ms).alias("max_lag_ms"),
        F.round(F.avg(lag_ms), 3).alias("avg_lag_ms"),
        F.count_if(lag_us > F.lit(max_lateness_ms * 1000)).alias("late_records"),
    )


def late_news_events(events: DataFrame, max_lateness_ms: int = 600_000) -> DataFrame:
    """Events whose arrival trails the event time by more than ``max_lateness_ms``."""
    lag_us = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    late = events.where(lag_us > F.lit(max_lateness_ms * 1000))
    return late.select(*FEED_KEYS, "event_ts", "arrival_ts",
                       F.expr("(unix_micros(arrival_ts) - unix_micros(event_ts)) div 1000")
                       .alias("lateness_ms"))


def sample_news_fraction(events: DataFrame, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample keyed by ``md5(seed:topic:partition:offset)``."""
    return hash_sample(events, fraction, seed, FEED_KEYS).select(
        *FEED_KEYS, "event_ts", "user_id", "page_id", "action")


def approx_distinct(col: Column, lg_k: int) -> Column:
    """Estimated distinct count from a mergeable HyperLogLog sketch with 2^lg_k buckets.

    The sketch is a compact object aggregated per task before the shuffle; small counts are
    exact.  ``hll_sketch_agg`` sketches can also be stored and merged later (``hll_union_agg``)
    to roll days up into weeks without rereading events.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def page_uv_approx(events: DataFrame, lg_k: int = PAGE_UV_LG_K) -> DataFrame:
    """Per (day, page): exact views and sketch-estimated distinct visitors."""
    return views(events).groupBy("event_date", "page_id").agg(
        F.count(F.lit(1)).alias("pv"), approx_distinct(user_key(), lg_k).alias("uv_approx"))


def overall_uv_approx(events: DataFrame, lg_k: int = DAY_UV_LG_K) -> DataFrame:
    """Per day: exact views and sketch-estimated distinct visitors."""
    return views(events).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("pv"), approx_distinct(user_key(), lg_k).alias("uv_approx"))


def _events(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    feed = read_table(spark, data_dir, "news_log")
    return news_events(feed, columns, _tasks(feed))


def _tasks(feed: DataFrame) -> int | None:
    """Tasks that a feed needs if they are more than a shuffle has anyway."""
    tasks = feed.count() // TASK_ROWS + 1
    return tasks if tasks > int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def run_overall_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return overall_uv(_events(spark, data_dir, ["action", "user_id"]))


def run_top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_pages(_events(spark, data_dir, ["action", "page_id", "user_id"]), k)


def run_news_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_daily_report(_events(spark, data_dir, ["event_date", "action", "user_id", "page_id"]))


def run_single_view_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_view_users(_events(spark, data_dir, ["event_date", "action", "user_id", "page_id"]))


def run_user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["event_date", "action", "user_id", "page_id", "section", "event_ts"]
    return user_daily_activity(_events(spark, data_dir, columns), _tasks(read_table(spark, data_dir, "news_log")))


def run_page_section_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_section_views(_events(spark, data_dir, ["action", "page_id", "section"]))


def run_section_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return section_daily_share(_events(spark, data_dir, ["event_date", "action", "section"]))


def run_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sessions(_events(spark, data_dir, ["event_ts", "user_id", "page_id", "action"]))


def run_session_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_daily_report(run_user_sessions(spark, data_dir))


def run_news_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_arrival_lag(_events(spark, data_dir, ["arrival_ts", "event_ts"]))


def run_late_news_events(spark: SparkSession, data_dir: str,
                         max_lateness_ms: int = 600_000) -> DataFrame:
    return late_news_events(_events(spark, data_dir, ["event_ts", "arrival_ts"]), max_lateness_ms)


def run_sample_news_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.3,
                             seed: int = 42) -> DataFrame:
    return sample_news_fraction(_events(spark, data_dir, ["event_ts", "user_id", "page_id", "action"]), fraction, seed)


def run_page_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_uv_approx(_events(spark, data_dir, ["event_date", "action", "page_id", "user_id"]))


def run_overall_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return overall_uv_approx(_events(spark, data_dir, ["event_date", "action", "user_id"]))


_EV = f"events AS ({NEWS_EVENTS_SQL})"
_VIEWS = "views AS (SELECT *, coalesce(user_id, -1) AS user_key FROM events WHERE action = 'view')"

USER_SESSIONS_SQL = f"""
WITH {_EV},
known AS (SELECT user_id, event_ts, page_id,
                 coalesce(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                          > INTERVAL 30 MINUTE, true) AS starts
          FROM events WHERE action = 'view' AND user_id IS NOT NULL),
numbered AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY event_ts
                                                  ROWS UNBOUNDED PRECEDING) AS session_no
             FROM known)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000 AS duration_ms,
       count(*)::BIGINT AS views, count(DISTINCT page_id)::BIGINT AS pages
FROM numbered GROUP BY user_id, session_no
"""

SESSION_DAILY_REPORT_SQL = f"""
SELECT CAST(session_start AS DATE) AS session_date, count(*)::BIGINT AS sessions,
       sum(views)::BIGINT AS views, count(*) FILTER (WHERE views = 1)::BIGINT AS single_view_sessions,
       round(avg(duration_ms), 3) AS avg_duration_ms
FROM ({USER_SESSIONS_SQL}) GROUP BY ALL
"""

NEWS_ARRIVAL_LAG_SQL = f"""
WITH {_EV}, lagged AS (
  SELECT topic, kafka_partition, date_trunc('hour', arrival_ts) AS arrival_hour,
         epoch_us(arrival_ts) - epoch_us(event_ts) AS lag_us FROM events)
SELECT topic, kafka_partition, arrival_hour, count(*)::BIGINT AS records,
       min(lag_us // 1000) AS min_lag_ms, max(lag_us // 1000) AS max_lag_ms,
       round(avg(lag_us // 1000), 3) AS avg_lag_ms,
       count(*) FILTER (WHERE lag_us > 600000000)::BIGINT AS late_records
FROM lagged GROUP BY ALL
"""

OVERALL_UV_SQL = f"""
WITH {_EV}, {_VIEWS}
SELECT count(*)::BIGINT AS pv, count(DISTINCT user_key)::BIGINT AS uv,
       count(DISTINCT user_id)::BIGINT AS known_uv FROM views
"""

TOP_PAGES_SQL = f"""
WITH {_EV}, {_VIEWS}
SELECT page_id, count(*)::BIGINT AS pv, count(DISTINCT user_key)::BIGINT AS uv
FROM views WHERE page_id IS NOT NULL GROUP BY page_id ORDER BY pv DESC, page_id LIMIT 10
"""

NEWS_DAILY_REPORT_SQL = f"""
WITH {_EV}, {_VIEWS},
per_user AS (SELECT event_date, user_key, count(*) AS n FROM views GROUP BY ALL),
users AS (SELECT event_date, count(*) AS uv, count(*) FILTER (WHERE n = 1) AS bounces
          FROM per_user GROUP BY ALL),
per_day AS (SELECT event_date, count(*) FILTER (WHERE action = 'view') AS pv,
                   count(*) FILTER (WHERE action = 'register') AS registrations,
                   count(DISTINCT page_id) FILTER (WHERE action = 'view') AS pages
            FROM events GROUP BY ALL)
SELECT d.event_date, d.pv::BIGINT AS pv, coalesce(u.uv, 0)::BIGINT AS uv,
       d.registrations::BIGINT AS registrations, coalesce(u.bounces, 0)::BIGINT AS bounces,
       d.pages::BIGINT AS pages
FROM per_day d LEFT JOIN users u USING (event_date)
"""

SINGLE_VIEW_USERS_SQL = f"""
WITH {_EV}, {_VIEWS}
SELECT event_date, user_key AS user_id, min(page_id) AS page_id FROM views
GROUP BY ALL HAVING count(*) = 1
"""

USER_DAILY_ACTIVITY_SQL = f"""
WITH {_EV}
SELECT event_date, user_id, count(*)::BIGINT AS views, count(DISTINCT page_id)::BIGINT AS pages,
       count(DISTINCT section)::BIGINT AS sections, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts
FROM events WHERE action = 'view' AND user_id IS NOT NULL GROUP BY ALL
"""

PAGE_SECTION_VIEWS_SQL = f"""
WITH {_EV},
per_page AS (SELECT section, page_id, count(*)::BIGINT AS pv FROM events
             WHERE action = 'view' AND page_id IS NOT NULL AND section IS NOT NULL GROUP BY ALL)
SELECT section, page_id, pv, (sum(pv) OVER (PARTITION BY section))::BIGINT AS section_pv,
       row_number() OVER (PARTITION BY section ORDER BY pv DESC, page_id)::INTEGER
         AS rank_in_section
FROM per_page ORDER BY section_pv DESC, section, rank_in_section
"""

SECTION_DAILY_SHARE_SQL = f"""
WITH {_EV},
per_section AS (SELECT event_date, section, count(*)::BIGINT AS pv FROM events
                WHERE action = 'view' GROUP BY ALL)
SELECT event_date, section, pv, (sum(pv) OVER (PARTITION BY event_date))::BIGINT AS day_pv,
       pv / (sum(pv) OVER (PARTITION BY event_date))::DOUBLE AS share
FROM per_section
"""

LATE_NEWS_EVENTS_SQL = f"""
WITH {_EV}
SELECT topic, kafka_partition, msg_offset, event_ts, arrival_ts,
       (epoch_us(arrival_ts) - epoch_us(event_ts)) // 1000 AS lateness_ms
FROM events WHERE epoch_us(arrival_ts) - epoch_us(event_ts) > 600000000
"""

SAMPLE_NEWS_FRACTION_SQL = f"""
WITH {_EV}
SELECT topic, kafka_partition, msg_offset, event_ts, user_id, page_id, action FROM events
WHERE ('0x' || substr(md5('42:' || topic || ':' || kafka_partition::VARCHAR || ':'
                          || msg_offset::VARCHAR), 1, 8))::UBIGINT < 0.3 * 4294967296
"""
