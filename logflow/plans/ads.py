"""Ad-click blacklist jobs.

A user is blocked when the blacklist has at least one entry with exactly their name and
``blocked = true``; false or null entries block nothing and names differing by case or spaces
match nothing.  Clicks are the valid click lines (one per ``recv_seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.operators.ranking import top_n_per_group
from logflow.plans.visitors import stretches
from logflow.session import ensure_checkpoint_dir, new_output_dir
from logflow.sources.ingest import (
    AD_CLICK_ROWS_SQL,
    SEARCH_FEED_ROWS_SQL,
    ad_click_rows,
    search_feed_rows,
)
from logflow.sources.tables import SCHEMAS, read_table

FLOOD_CLICKS = 20
CREDIT_MINUTES = 30


def blocked_users(blacklist: DataFrame) -> DataFrame:
    """Distinct names with at least one true entry."""
    return blacklist.where(F.col("blocked")).select("user_name").distinct()


def effective_blacklist(blacklist: DataFrame) -> DataFrame:
    """Blocked users with the time of their first blocking entry and their number of entries."""
    per_user = blacklist.groupBy("user_name").agg(
        F.min(F.when(F.col("blocked"), F.col("listed_at"))).alias("first_blocked_at"),
        F.count(F.lit(1)).alias("entries"),
        F.bool_or(F.coalesce(F.col("blocked"), F.lit(False))).alias("_any_true"),
    )
    return per_user.where("_any_true").select("user_name", "first_blocked_at", "entries")


def user_flags(blacklist: DataFrame) -> DataFrame:
    """Per listed name: true if any entry is true, else false if any is false, else null.

    ``max`` over booleans ignores nulls and orders false before true, which is exactly that rule.
    """
    return blacklist.groupBy("user_name").agg(F.max("blocked").alias("blocked"))


def click_blacklist_flag(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Every click with its user's flag (null when unlisted); one row per click."""
    flags = user_flags(blacklist)
    return clicks.join(flags, "user_name", "left").select(
        "recv_seq", "click_date", "user_name", "blocked")


def blocked_click_report(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Per day and blocked user, the number of clicks the filter removes."""
    blocked = blocked_users(blacklist)
    removed = clicks.join(blocked, "user_name", "inner")
    return removed.groupBy("click_date", "user_name").agg(F.count(F.lit(1)).alias("clicks"))


def blocked_click_share(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Per click date: clicks received, clicks the blacklist blocks and the blocked share.

    The blocked users are flagged through a size-checked broadcast join, so the clicks are not
    shuffled for the join; the daily counts are combined map-side before one small shuffle.
    """
    blocked = blocked_users(blacklist).withColumn("_blocked", F.lit(True))
    per_day = clicks.join(blocked, "user_name", "left").groupBy("click_date").agg(
        F.count(F.lit(1)).alias("clicks"), F.count("_blocked").alias("blocked_clicks"))
    return per_day.select(
        "click_date", "clicks", "blocked_clicks",
        (F.col("blocked_clicks") / F.col("clicks")).alias("blocked_share"))


def click_flood_blacklist(clicks: DataFrame, blacklist: DataFrame,
                          least: int = FLOOD_CLICKS) -> DataFrame:
    """New blacklist entries for users with ``least`` clicks or more of one click date.

    An entry dates from the click that made it so many, on the first such occasion.  Users who are
    blocked already get none.  At most ``least`` clicks per user and date leave a task.
    """
    counted = top_n_per_group(clicks.select("user_name", "click_date", "arrival_ts"),
                              ["user_name", "click_date"], [F.asc("arrival_ts")], least, "_n")
    flooding = counted.where(F.col("_n") == least).groupBy("user_name").agg(
        F.min("arrival_ts").alias("listed_at"))
    fresh = flooding.join(blocked_users(blacklist), "user_name", "left_anti")
    return fresh.select("user_name", F.lit(True).alias("blocked"), "listed_at")


def extend_blacklist(clicks: DataFrame, path: str, least: int = FLOOD_CLICKS) -> DataFrame:
    """Append the entries of :func:`click_flood_blacklist` to the blacklist stored at ``path``.

    Returns the entries added.  They are settled in the checkpoint folder before the table changes,
    and existing files stay as they are, so readers are not disturbed.  Users added once are blocked,
    so the same clicks add nothing again.
    """
    spark = clicks.sparkSession
    ensure_checkpoint_dir(spark)
    blacklist = spark.read.schema(SCHEMAS["ad_blacklist"]).parquet(path)
    added = click_flood_blacklist(clicks, blacklist, least).checkpoint()
    added.write.mode("append").parquet(path)
    return added


def keyword_ad_clicks(searches: DataFrame, clicks: DataFrame,
                      within_minutes: int = CREDIT_MINUTES) -> DataFrame:
    """Searches per keyword and the ad clicks that followed them.

    A click is credited to the latest search of its user in the ``within_minutes`` before it; of
    searches at the same instant, to the smallest keyword.  Clicks without such a search are counted
    under a null keyword.  Searches and clicks of a user are put in one order and never paired, in
    stretches of time, so a very active user is spread over tasks.
    """
    gap_us = within_minutes * 60_000_000
    nothing = F.lit(None).cast("string")
    rows = searches.select("user_name", "arrival_ts", F.lit(0).alias("_click"), "keyword").unionByName(
        clicks.select("user_name", "arrival_ts", F.lit(1).alias("_click"), nothing.alias("keyword")))
    placed = F.posexplode(stretches(F.col("arrival_ts"), gap_us, ahead=True)).alias("_guest", "_stretch")
    # Of searches at the same instant the smallest keyword comes last, just before the clicks.
    before = (Window.partitionBy("user_name", "_stretch")
              .orderBy("arrival_ts", "_click", F.desc("keyword"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    searched = F.when(F.col("_click") == 0, F.struct("arrival_ts", "keyword"))
    latest = F.last(searched, ignorenulls=True).over(before)
    rows = rows.select("*", placed).withColumn("_latest", latest).where("_guest = 0")
    wait = F.unix_micros("arrival_ts") - F.unix_micros("_latest.arrival_ts")
    keyword = F.when(F.col("_click") == 0, F.col("keyword")).when(wait <= gap_us, F.col("_latest.keyword"))
    counts = rows.groupBy(keyword.alias("keyword")).agg(
        F.count_if(F.col("_click") == 0).alias("searches"), F.count_if(F.col("_click") == 1).alias("ad_clicks"))
    return counts.withColumn("click_rate", F.col("ad_clicks") / F.nullif(F.col("searches"), F.lit(0)))


def _clicks(spark: SparkSession, data_dir: str, keep_line: bool = False) -> DataFrame:
    return ad_click_rows(read_table(spark, data_dir, "ad_click_lines"), keep_line)


def _blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_blacklist")


def run_effective_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return effective_blacklist(_blacklist(spark, data_dir))


def run_click_blacklist_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_blacklist_flag(_clicks(spark, data_dir), _blacklist(spark, data_dir))


def run_blocked_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocked_click_share(_clicks(spark, data_dir), _blacklist(spark, data_dir))


def run_blocked_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocked_click_report(_clicks(spark, data_dir), _blacklist(spark, data_dir))


def run_click_flood_blacklist(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extend a copy of the blacklist, stored at ``out_dir``, by users who flood the ads with clicks."""
    path = out_dir or new_output_dir(spark, "ad-blacklist")
    _blacklist(spark, data_dir).write.parquet(path)
    return extend_blacklist(_clicks(spark, data_dir), path)


def run_keyword_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    searches = search_feed_rows(read_table(spark, data_dir, "search_feed"),
                                ["arrival_ts", "user_name", "keyword"])
    clicks = _clicks(spark, data_dir).join(
        blocked_users(_blacklist(spark, data_dir)), "user_name", "left_anti")
    return keyword_ad_clicks(searches, clicks)


_CLICKS = f"clicks AS ({AD_CLICK_ROWS_SQL})"
_BLOCKED = "blocked AS (SELECT DISTINCT user_name FROM ad_blacklist WHERE blocked)"

EFFECTIVE_BLACKLIST_SQL = """
SELECT user_name, min(listed_at) FILTER (WHERE blocked) AS first_blocked_at,
       count(*)::BIGINT AS entries
FROM ad_blacklist GROUP BY user_name HAVING bool_or(coalesce(blocked, false))
"""

CLICK_BLACKLIST_FLAG_SQL = f"""
WITH {_CLICKS}, flags AS (SELECT user_name, max(blocked) AS blocked FROM ad_blacklist GROUP BY ALL)
SELECT c.recv_seq, c.click_date, c.user_name, f.blocked
FROM clicks c LEFT JOIN flags f ON c.user_name = f.user_name
"""

BLOCKED_CLICK_REPORT_SQL = f"""
WITH {_CLICKS}, {_BLOCKED}
SELECT click_date, user_name, count(*)::BIGINT AS clicks
FROM clicks WHERE user_name IN (SELECT user_name FROM blocked) GROUP BY ALL
"""

BLOCKED_CLICK_SHARE_SQL = f"""
WITH {_CLICKS}, {_BLOCKED}
SELECT c.click_date, count(*)::BIGINT AS clicks, count(b.user_name)::BIGINT AS blocked_clicks,
       count(b.user_name) / count(*) AS blocked_share
FROM clicks c LEFT JOIN blocked b ON c.user_name = b.user_name GROUP BY c.click_date
"""

CLICK_FLOOD_BLACKLIST_SQL = f"""
WITH {_CLICKS}, {_BLOCKED},
numbered AS (SELECT user_name, arrival_ts,
                    row_number() OVER (PARTITION BY user_name, click_date ORDER BY arrival_ts) AS n
             FROM clicks WHERE user_name NOT IN (SELECT user_name FROM blocked))
SELECT user_name, true AS blocked, min(arrival_ts) AS listed_at FROM numbered WHERE n = 20
GROUP BY user_name
"""

KEYWORD_AD_CLICKS_SQL = f"""
WITH {_CLICKS}, {_BLOCKED}, searches AS ({SEARCH_FEED_ROWS_SQL}),
passed AS (SELECT * FROM clicks WHERE user_name NOT IN (SELECT user_name FROM blocked)),
instants AS (SELECT user_name, arrival_ts, min(keyword) AS keyword FROM searches GROUP BY ALL),
credited AS (SELECT CASE WHEN p.arrival_ts - s.arrival_ts <= INTERVAL 30 MINUTE THEN s.keyword END AS keyword
             FROM passed p ASOF LEFT JOIN instants s
               ON p.user_name = s.user_name AND p.arrival_ts >= s.arrival_ts),
counted AS (SELECT keyword, 1 AS search, 0 AS click FROM searches
            UNION ALL SELECT keyword, 0, 1 FROM credited)
SELECT keyword, sum(search)::BIGINT AS searches, sum(click)::BIGINT AS ad_clicks,
       sum(click) / nullif(sum(search), 0) AS click_rate
FROM counted GROUP BY keyword
"""
