"""Search keyword reports over the daily search logs and the live search feed.

Log rows are the valid search-log lines (repeated lines count again); feed rows are the valid
live searches, one per feed record, dated by the UTC day of arrival.  Text compares exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.functions.columns import utc_date
from logflow.operators.filters import filter_optional_lists
from logflow.operators.lists import sorted_value_lists
from logflow.operators.ranking import top_n_per_group, with_group_total
from logflow.operators.sampling import hash_top_n
from logflow.session import ensure_checkpoint_dir, new_output_dir
from logflow.sources.files import save_table
from logflow.sources.ingest import (
    AD_CLICK_ROWS_SQL,
    SEARCH_FEED_ROWS_SQL,
    SEARCH_LOG_ROWS_SQL,
    ad_click_rows,
    search_feed_rows,
    search_log_rows,
)
from logflow.sources.tables import read_table

DEFAULT_CITIES = ("Lunport",)
DEFAULT_PLATFORMS = ("android",)
DEFAULT_VERSIONS = ("1.0", "2.0")


def filter_searches(rows: DataFrame, cities: Sequence[str] | None = DEFAULT_CITIES,
                    platforms: Sequence[str] | None = DEFAULT_PLATFORMS,
                    versions: Sequence[str] | None = DEFAULT_VERSIONS) -> DataFrame:
    """Rows whose city, platform and app version are in the given lists; empty lists allow all."""
    return filter_optional_lists(rows, {"city": cities, "platform": platforms,
                                        "app_version": versions})


def keyword_daily_uv(rows: DataFrame) -> DataFrame:
    """Per (search_date, keyword): distinct users and number of searches."""
    return rows.groupBy("search_date", "keyword").agg(
        F.countDistinct("user_name").alias("uv"), F.count(F.lit(1)).alias("searches"))


def keyword_day_over_day(rows: DataFrame) -> DataFrame:
    """Per (search_date, keyword): searches and distinct users next to the previous calendar
    day's figures for the same keyword (null when the keyword was not searched that day).

    One aggregation gives the daily figures; a window over each keyword's days (one row per
    day, so small even for the most searched keyword) looks one row back and keeps the values
    only when that row is exactly the day before.
    """
    daily = rows.groupBy("search_date", "keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("user_name").alias("uv"))
    w = Window.partitionBy("keyword").orderBy("search_date")
    day_before = F.lag("search_date").over(w) == F.date_sub("search_date", 1)
    return daily.select(
        "search_date", "keyword", "searches", "uv",
        F.when(day_before, F.lag("searches").over(w)).alias("prev_searches"),
        F.when(day_before, F.lag("uv").over(w)).alias("prev_uv"))


def daily_top_keywords(rows: DataFrame, cities: Sequence[str] | None = DEFAULT_CITIES,
                       platforms: Sequence[str] | None = DEFAULT_PLATFORMS,
                       versions: Sequence[str] | None = DEFAULT_VERSIONS, n: int = 3) -> DataFrame:
    """Each day's ``n`` keywords with the most distinct users, with the day's top-n total.

    Plan: filter (pushed into the parse projection), distinct-user count per (day, keyword),
    top-n per day with a group limit before the shuffle, the day total over those few rows, and
    one ordering by total descending, day, uv descending, keyword.
    """
    uv = (filter_searches(rows, cities, platforms, versions)
          .groupBy("search_date", "keyword").agg(F.countDistinct("user_name").alias("uv")))
    kept = top_n_per_group(uv, ["search_date"], [F.desc("uv"), F.asc("keyword")], n)
    totals = with_group_total(kept, ["search_date"], "uv", "total_uv")
    return (totals.select("search_date", "keyword", "uv", F.col("total_uv").cast("bigint"))
            .orderBy(F.desc("total_uv"), F.asc("search_date"), F.desc("uv"), F.asc("keyword")))


def daily_keyword_digest(top_rows: DataFrame) -> DataFrame:
    """Per day: total of the kept uv, number of kept keywords and ``keyword:uv`` pairs.

    The pairs are sorted as text and joined with commas; keywords may contain commas, so the
    list is for display and ``keyword_count`` gives the number of pairs.
    """
    pair = F.concat_ws(":", "keyword", F.col("uv").cast("string"))
    return top_rows.groupBy("search_date").agg(
        F.sum("uv").cast("bigint").alias("total_uv"),
        F.count(F.lit(1)).cast("int").alias("keyword_count"),
        F.array_join(F.sort_array(F.collect_list(pair)), ",").alias("keyword_uv"),
    )


def save_daily_top_keywords(result: DataFrame, table: str, path: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """Save the ranking as catalog table ``table``; fails when it exists unless overwriting.

    A table keeps no row order, so the rows read back are ordered again.
    """
    saved = save_table(result, table, path, mode)
    return saved.orderBy(F.desc("total_uv"), F.asc("search_date"), F.desc("uv"), F.asc("keyword"))


def searches_per_city(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("searches"),
                                    F.countDistinct("user_name").alias("users"))


def platform_city_grid(rows: DataFrame) -> DataFrame:
    """Searches and users for every (city, platform) pair of the seen values, zeros included.

    The output is the product of the two distinct-value sets, so its size is set by them, not by
    the number of search rows.  The measured (city, platform) pairs are computed once and
    checkpointed.  Nothing goes through the driver: the platforms are hashed into
    buckets, every city is repeated once per bucket and the two sides meet in an equi-join on
    the bucket number, which spreads the product over many tasks.  Measured pairs are joined
    onto the grid; no cross join is planned.
    """
    # The measured pairs are at most as many as the output rows; checkpointing them to the shared
    # checkpoint folder lets the size check, both value sets and the join read one scan's result.
    ensure_checkpoint_dir(rows.sparkSession)
    measured = rows.groupBy("city", "platform").agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("user_name").alias("users")
    ).checkpoint(eager=True)
    cities = measured.select("city").distinct()
    distinct_platforms = measured.select("platform").distinct()
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    city_side = cities.select("city", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
                              .alias("_bucket"))
    platform_side = distinct_platforms.select(
        "platform", F.pmod(F.xxhash64("platform"), F.lit(buckets)).alias("_bucket"))
    grid = city_side.join(platform_side, "_bucket").select("city", "platform")
    g, m = grid.alias("g"), measured.alias("m")
    joined = g.join(m, F.col("g.city").eqNullSafe(F.col("m.city"))
                    & F.col("g.platform").eqNullSafe(F.col("m.platform")), "left")
    return joined.select(
        F.col("g.city").alias("city"), F.col("g.platform").alias("platform"),
        F.coalesce(F.col("m.searches"), F.lit(0)).cast("bigint").alias("searches"),
        F.coalesce(F.col("m.users"), F.lit(0)).cast("bigint").alias("users"),
    )


def distinct_search_lines(rows: DataFrame) -> DataFrame:
    """Distinct searches over all six fields, with how many rows each stands for."""
    cols = ["search_date", "user_name", "keyword", "city", "platform", "app_version"]
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def user_keyword_lists(rows: DataFrame) -> DataFrame:
    """Per (search_date, user): every keyword searched, repeats kept, sorted by code point.

    Repeated keywords of a user are counted before the shuffle, so a user with a huge number of
    searches ships one row per distinct keyword."""
    lists = sorted_value_lists(rows, ["search_date", "user_name"], "keyword", "keywords")
    return lists.select("search_date", "user_name", "keywords",
                        F.size("keywords").cast("int").alias("n"))


def sample_users(rows: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, users)`` distinct users chosen repeatably by ``md5(seed:user)``."""
    return hash_top_n(rows.select("user_name").distinct(), n, seed, "user_name")


def merged_searches(log_rows: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """All searches of both sources as (source, search_date, user_name, keyword), repeats kept."""
    log = log_rows.select(F.lit("log").alias("source"), "search_date", "user_name", "keyword")
    feed = feed_rows.select(F.lit("feed").alias("source"), utc_date(F.col("arrival_ts"))
                            .alias("search_date"), "user_name", "keyword")
    return log.unionByName(feed)


def keyword_log_vs_feed(merged: DataFrame) -> DataFrame:
    """Per (search_date, keyword) in either source: distinct users in the log and in the feed.

    Users are first made distinct per (day, keyword, source); the second aggregation then counts
    them per source, so one shuffle key carries both sides and no outer join is needed.
    """
    distinct_users = merged.select("search_date", "keyword", "source", "user_name").distinct()
    return distinct_users.groupBy("search_date", "keyword").agg(
        F.count_if(F.col("source") == "log").alias("log_uv"),
        F.count_if(F.col("source") == "feed").alias("feed_uv"),
    )


def feed_daily_top_keywords(feed_rows: DataFrame, k: int = 3) -> DataFrame:
    """Per arrival day, the ``k`` keywords searched most often, with their rank."""
    counts = feed_rows.groupBy(utc_date(F.col("arrival_ts")).alias("search_date"), "keyword").agg(
        F.count(F.lit(1)).alias("n"))
    ranked = top_n_per_group(counts, ["search_date"], [F.desc("n"), F.asc("keyword")], k, "rank")
    return ranked.select("search_date", "keyword", "n", F.col("rank").cast("int"))


def users_search_and_click(log_rows: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct users present both among searchers and among ad clickers.

    Each side is made distinct first (combined map-side), so the semi-join sees every user at
    most once per side however many searches or clicks a user has, and both sides arrive
    hash-partitioned by user, ready for the join.  Null names match each other, as in a set
    intersection.
    """
    searchers = log_rows.select("user_name").distinct()
    clickers = clicks.select(F.col("user_name").alias("_clicker")).distinct()
    return searchers.join(clickers, searchers["user_name"].eqNullSafe(clickers["_clicker"]),
                          "left_semi")


def read_search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid search-log rows of the ``search_log`` table in ``data_dir``."""
    return search_log_rows(read_table(spark, data_dir, "search_log"))


def _feed(spark: SparkSession, data_dir: str,
          columns: list[str] | None = None) -> DataFrame:
    return search_feed_rows(read_table(spark, data_dir, "search_feed"),
                            columns or ["arrival_ts", "user_name", "keyword"])


def run_daily_top_keywords(spark: SparkSession, data_dir: str,
                           cities: Sequence[str] | None = DEFAULT_CITIES,
                           platforms: Sequence[str] | None = DEFAULT_PLATFORMS,
                           versions: Sequence[str] | None = DEFAULT_VERSIONS, n: int = 3,
                           table: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Rank the day's keywords and save the result as a catalog table, returned read back.

    ``table`` defaults to a new unique name whose files live under the work root.
    """
    result = daily_top_keywords(read_search_rows(spark, data_dir), cities, platforms, versions, n)
    out = new_output_dir(spark, "daily-top-keywords")
    name = table or "daily_top_keywords_" + out.rsplit("-", 1)[-1]
    return save_daily_top_keywords(result, name, out + "/table", mode)


def run_daily_keyword_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_keyword_digest(daily_top_keywords(read_search_rows(spark, data_dir)))


def run_keyword_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_day_over_day(read_search_rows(spark, data_dir))


def run_keyword_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_daily_uv(read_search_rows(spark, data_dir))


def run_search_filter_lists(spark: SparkSession, data_dir: str,
                            cities: Sequence[str] | None = DEFAULT_CITIES,
                            platforms: Sequence[str] | None = DEFAULT_PLATFORMS,
                            versions: Sequence[str] | None = DEFAULT_VERSIONS) -> DataFrame:
    return filter_searches(read_search_rows(spark, data_dir), cities, platforms, versions)


def run_searches_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches_per_city(read_search_rows(spark, data_dir))


def run_platform_city_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_city_grid(read_search_rows(spark, data_dir))


def run_distinct_search_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_search_lines(read_search_rows(spark, data_dir))


def run_user_keyword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_keyword_lists(read_search_rows(spark, data_dir))


def run_sample_users_exact(spark: SparkSession, data_dir: str, n: int = 100,
                           seed: int = 42) -> DataFrame:
    return sample_users(read_search_rows(spark, data_dir), n, seed)


def run_merged_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_searches(read_search_rows(spark, data_dir), _feed(spark, data_dir))


def run_keyword_log_vs_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_log_vs_feed(merged_searches(read_search_rows(spark, data_dir), _feed(spark, data_dir)))


def run_feed_daily_top_keywords(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return feed_daily_top_keywords(_feed(spark, data_dir, ["arrival_ts", "keyword"]), k)


def run_users_search_and_click(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = ad_click_rows(read_table(spark, data_dir, "ad_click_lines"))
    return users_search_and_click(read_search_rows(spark, data_dir), clicks)


_LOG = f"log_rows AS ({SEARCH_LOG_ROWS_SQL})"
_FEED = f"feed_rows AS ({SEARCH_FEED_ROWS_SQL})"

_TOP_SQL = f"""
WITH {_LOG},
uv AS (SELECT search_date, keyword, count(DISTINCT user_name)::BIGINT AS uv FROM log_rows
       WHERE city IN ('Lunport') AND platform IN ('android') AND app_version IN ('1.0', '2.0')
       GROUP BY ALL),
kept AS (SELECT * FROM uv
         QUALIFY row_number() OVER (PARTITION BY search_date ORDER BY uv DESC, keyword) <= 3)
SELECT search_date, keyword, uv,
       (sum(uv) OVER (PARTITION BY search_date))::BIGINT AS total_uv FROM kept
"""

DAILY_TOP_KEYWORDS_SQL = f"""
SELECT * FROM ({_TOP_SQL}) ORDER BY total_uv DESC, search_date, uv DESC, keyword
"""

DAILY_KEYWORD_DIGEST_SQL = f"""
SELECT search_date, sum(uv)::BIGINT AS total_uv, count(*)::INTEGER AS keyword_count,
       array_to_string(list_sort(list(keyword || ':' || uv::VARCHAR)), ',') AS keyword_uv
FROM ({_TOP_SQL}) GROUP BY search_date
"""

KEYWORD_DAILY_UV_SQL = f"""
WITH {_LOG}
SELECT search_date, keyword, count(DISTINCT user_name)::BIGINT AS uv, count(*)::BIGINT AS searches
FROM log_rows GROUP BY ALL
"""

KEYWORD_DAY_OVER_DAY_SQL = f"""
WITH {_LOG}, daily AS (
  SELECT search_date, keyword, count(*)::BIGINT AS searches,
         count(DISTINCT user_name)::BIGINT AS uv
  FROM log_rows GROUP BY ALL)
SELECT d.search_date, d.keyword, d.searches, d.uv, p.searches AS prev_searches, p.uv AS prev_uv
FROM daily d LEFT JOIN daily p ON p.keyword = d.keyword AND p.search_date + 1 = d.search_date
"""

SEARCH_FILTER_LISTS_SQL = f"""
WITH {_LOG}
SELECT * FROM log_rows
WHERE city IN ('Lunport') AND platform IN ('android') AND app_version IN ('1.0', '2.0')
"""

SEARCHES_PER_CITY_SQL = f"""
WITH {_LOG}
SELECT city, count(*)::BIGINT AS searches, count(DISTINCT user_name)::BIGINT AS users
FROM log_rows GROUP BY city
"""

PLATFORM_CITY_GRID_SQL = f"""
WITH {_LOG},
cities AS (SELECT DISTINCT city FROM log_rows),
platforms AS (SELECT DISTINCT platform FROM log_rows),
measured AS (SELECT city, platform, count(*) AS searches, count(DISTINCT user_name) AS users
             FROM log_rows GROUP BY ALL)
SELECT c.city, p.platform, coalesce(m.searches, 0)::BIGINT AS searches,
       coalesce(m.users, 0)::BIGINT AS users
FROM cities c CROSS JOIN platforms p
LEFT JOIN measured m ON m.city IS NOT DISTINCT FROM c.city
                    AND m.platform IS NOT DISTINCT FROM p.platform
"""

DISTINCT_SEARCH_LINES_SQL = f"""
WITH {_LOG}
SELECT search_date, user_name, keyword, city, platform, app_version, count(*)::BIGINT AS copies
FROM log_rows GROUP BY ALL
"""

USER_KEYWORD_LISTS_SQL = f"""
WITH {_LOG}
SELECT search_date, user_name, list_sort(list(keyword)) AS keywords, count(*)::INTEGER AS n
FROM log_rows GROUP BY ALL
"""

SAMPLE_USERS_EXACT_SQL = f"""
WITH {_LOG}
SELECT user_name FROM (SELECT DISTINCT user_name FROM log_rows)
ORDER BY ('0x' || substr(md5('42:' || user_name), 1, 8))::UBIGINT, user_name LIMIT 100
"""

MERGED_SEARCHES_SQL = f"""
WITH {_LOG}, {_FEED}
SELECT 'log' AS source, search_date, user_name, keyword FROM log_rows
UNION ALL
SELECT 'feed', CAST(arrival_ts AS DATE), user_name, keyword FROM feed_rows
"""

KEYWORD_LOG_VS_FEED_SQL = f"""
SELECT search_date, keyword,
       count(DISTINCT user_name) FILTER (WHERE source = 'log')::BIGINT AS log_uv,
       count(DISTINCT user_name) FILTER (WHERE source = 'feed')::BIGINT AS feed_uv
FROM ({MERGED_SEARCHES_SQL}) GROUP BY ALL
"""

FEED_DAILY_TOP_KEYWORDS_SQL = f"""
WITH {_FEED},
counts AS (SELECT CAST(arrival_ts AS DATE) AS search_date, keyword, count(*)::BIGINT AS n
           FROM feed_rows GROUP BY ALL)
SELECT search_date, keyword, n,
       row_number() OVER (PARTITION BY search_date ORDER BY n DESC, keyword)::INTEGER AS rank
FROM counts QUALIFY rank <= 3
"""

USERS_SEARCH_AND_CLICK_SQL = f"""
WITH {_LOG}, clicks AS ({AD_CLICK_ROWS_SQL})
SELECT user_name FROM log_rows INTERSECT SELECT user_name FROM clicks
"""


# --------------------------------------------------------------------------- approximate

# HyperLogLog sketch size (log2 of the bucket count): about 0.8 % relative standard error.
KEYWORD_UV_LG_K = 14


def keyword_uv_approx(feed_rows: DataFrame, lg_k: int = KEYWORD_UV_LG_K) -> DataFrame:
    """Per arrival day and keyword: exact searches and sketch-estimated distinct users."""
    return feed_rows.groupBy(utc_date(F.col("arrival_ts")).alias("search_date"), "keyword").agg(
        F.count(F.lit(1)).alias("searches"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).cast("double")
        .alias("uv_approx"))


def heavy_keywords(feed_rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Keywords making up at least ``share`` of all searches, with their counts.

    Counts come from one partial-aggregated group-by (each task sends one row per keyword it saw,
    so a keyword holding a large share costs one row per task).  They are checkpointed to the
    shared checkpoint folder so that the total - a scalar taken from them - and the filter read
    the same counts without aggregating twice.  Counts are exact, well inside the allowed error.
    """
    ensure_checkpoint_dir(feed_rows.sparkSession)
    counts = feed_rows.groupBy("keyword").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    heavy = counts.where(F.col("n") >= F.lit(share * total))
    return heavy.select("keyword", F.col("n").cast("double").alias("n_approx"))


def run_keyword_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_uv_approx(_feed(spark, data_dir))


def run_heavy_keywords_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return heavy_keywords(_feed(spark, data_dir, ["keyword"]), share)
