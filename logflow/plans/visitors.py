"""Paths and habits of known visitors of the news site: next pages, return visits, related pages.

All reports read the views (action ``view``) of known users in the typed news events.  A very active
user never fills one task: paths are followed inside stretches of a few hours, and the pages of one
user's day are paired in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.operators.ranking import add_global_position
from logflow.session import ensure_checkpoint_dir
from logflow.sources.ingest import NEWS_EVENTS_SQL, REASON, news_events, parse_news_log
from logflow.sources.tables import FEED_KEYS, read_table

VISIT_GAP_MINUTES = 30
# Length of the stretches in which a user's rows are followed, in gaps.
STRETCH = 6
# Pages whose neighbours in all baskets are counted together, and counters that this takes, at most.
BASKET_BLOCK, COUNTERS = 500, 4_000_000
# Pages of a basket from which on each of its pages is counted by itself.
LONG_BASKET = 200


def stretches(time: Column, gap_us: int, ahead: bool) -> Column:
    """The numbers of the stretches of time that a row takes part in, its own one first.

    Stretches are ``STRETCH`` gaps long.  A row within a gap of a border is also a guest in the
    stretch across it: with ``ahead`` in the next one, else in the one before.  So whatever lies at
    most a gap before (or after) a row is found in the row's own stretch.
    """
    length = F.lit(STRETCH * gap_us)
    micros = F.unix_micros(time)
    place = F.pmod(micros, length)
    own = ((micros - place) / length).cast("bigint")
    if ahead:
        return F.when(place >= length - gap_us, F.array(own, own + 1)).otherwise(F.array(own))
    return F.when(place <= gap_us, F.array(own, own - 1)).otherwise(F.array(own))


def known_views(events: DataFrame) -> DataFrame:
    """Views with a user and a page."""
    return events.where((F.col("action") == "view") & F.col("user_id").isNotNull()
                        & F.col("page_id").isNotNull())


def page_flow(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Moves from each page to the page the same user views next, and visits that end there.

    A visit ends (null ``to_page``) when no view follows within ``gap_minutes``.  Returns per pair
    its moves, the distinct users who made them, and the share of all moves from the page.
    """
    gap_us = gap_minutes * 60_000_000
    rows = known_views(events).select(
        "user_id", "page_id", "event_ts", "arrival_ts", *FEED_KEYS,
        F.posexplode(stretches(F.col("event_ts"), gap_us, ahead=False)).alias("_guest", "_stretch"))
    after = Window.partitionBy("user_id", "_stretch").orderBy("event_ts", "arrival_ts", *FEED_KEYS)
    wait = F.unix_micros(F.lead("event_ts").over(after)) - F.unix_micros("event_ts")
    moves = rows.withColumn("to_page", F.when(wait <= gap_us, F.lead("page_id").over(after)))
    # Counted per user first, so the users of a busy pair are spread over tasks.
    per_user = moves.where("_guest = 0").groupBy(
        F.col("page_id").alias("from_page"), "to_page", "user_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_user.groupBy("from_page", "to_page").agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("users"))
    total = F.sum("moves").over(Window.partitionBy("from_page"))
    return pairs.withColumn("share", F.col("moves") / total)


def visitor_retention(events: DataFrame) -> DataFrame:
    """Users by the day of their first view, and how many of them return after how many days.

    Reads (user_id, event_date) of views.  One row per first day and number of days on which some
    of its users came back; day 0 has them all.
    """
    days = events.where("user_id IS NOT NULL").select("user_id", "event_date").distinct()
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    since = days.select(first.alias("first_date"), F.datediff("event_date", first).alias("days_after"))
    returned = since.groupBy("first_date", "days_after").agg(F.count(F.lit(1)).alias("returned_users"))
    everyone = F.max(F.when(F.col("days_after") == 0, F.col("returned_users"))).over(
        Window.partitionBy("first_date"))
    return returned.select("first_date", "days_after", everyone.alias("cohort_users"), "returned_users",
                           (F.col("returned_users") / everyone).alias("share"))


def _closest(pages: int, blocks: int, k: int, least_shared: int) -> Callable:
    """Count the pages next to those of one block, and choose the ``k`` most similar to each.

    Pages are numbers below ``pages``, and those of a block are equal modulo ``blocks``.  A basket
    lists its pages, each with the number of its baskets in the upper 32 bits.
    """
    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, shared, baskets = None, None, np.zeros(pages, np.int64)
        for batch in batches:
            if block is None:
                block = batch.column("block")[0].as_py()
                shared = np.zeros((len(range(block, pages, blocks)), pages), np.int32)
            lists = batch.column("pages")
            listed, length = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
            page = listed & (2**32 - 1)
            baskets[page] = listed >> 32
            ends = np.cumsum(length)
            own = np.flatnonzero(page % blocks == block)
            basket = np.searchsorted(ends, own, "right")
            row, n, start = page[own] // blocks, length[basket], (ends - length)[basket]
            long_ = n >= LONG_BASKET
            for r, at, size in zip(row[long_], start[long_], n[long_], strict=True):
                shared[r][page[at: at + size]] += 1
            row, n, start = row[~long_], n[~long_], start[~long_]
            for at in range(0, len(n), 10_000):
                r, size, first = (x[at: at + 10_000] for x in (row, n, start))
                other = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
                np.add.at(shared.reshape(-1), np.repeat(r * pages, size) + page[other], 1)
        found = []
        for r, a in enumerate(range(block, pages, blocks)):
            shared[r, a] = 0
            b = np.flatnonzero(shared[r] >= max(least_shared, 1))
            n = shared[r, b].astype(np.int64)
            similarity = n / (baskets[a] + baskets[b] - n)
            if len(b) > k:
                some = similarity >= np.partition(similarity, -k)[-k]
                b, n, similarity = b[some], n[some], similarity[some]
            best = np.lexsort((b, -n, -similarity))[:k]
            found.append((np.full(len(best), a), b[best], n[best], similarity[best],
                          np.arange(1, len(best) + 1, dtype=np.int32)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                         names=["a", "b", "shared", "similarity", "rank"])
    return closest


def related_pages(events: DataFrame, k: int = 10, least_shared: int = 3) -> DataFrame:
    """For each page the ``k`` pages most often viewed by the same users on the same day.

    A basket is the set of pages a user viewed on a day.  Two pages are as similar as the baskets
    with both are many among those with either; pairs in fewer than ``least_shared`` baskets are
    left out, and so are rare pages from the start.  Pages are divided into blocks, and a basket is
    sent once to each block that it has pages of.  There the pairs are counted in an array, so only
    baskets are shuffled and never their pairs.  Baskets are read several times, so they are kept
    in the checkpoint folder.
    """
    basket = ["user_id", "event_date"]
    ensure_checkpoint_dir(events.sparkSession)
    views = known_views(events).select(*basket, "page_id").distinct().checkpoint()
    seen = views.groupBy("page_id").agg(F.count(F.lit(1)).alias("baskets")).where(
        F.col("baskets") >= least_shared)
    # Numbers follow the page ids, so that they decide between equals in the same way.
    pages = add_global_position(seen, [F.asc("page_id")], "_number").withColumn(
        "_number", F.col("_number") - 1)
    total = pages.count()
    blocks = total // max(min(BASKET_BLOCK, COUNTERS // max(total, 1)), 1) + 1
    listed = (F.col("baskets") * F.lit(2**32) + F.col("_number")).alias("_page")
    baskets = views.join(pages.select("page_id", listed), "page_id").groupBy(*basket).agg(
        F.collect_list("_page").alias("pages")).where(F.size("pages") > 1)
    own = F.array_distinct(F.transform("pages", lambda p: p.bitwiseAND(F.lit(2**32 - 1)) % blocks))
    # Few bytes make many pairs, so tasks are not to be merged by their size.
    tasks = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(4 * blocks, 1_000))
    best = (baskets.select("pages", F.explode(own).alias("block")).repartition(tasks, "block")
            .groupBy("block").applyInArrow(_closest(total, blocks, k, least_shared),
                                           "a bigint, b bigint, shared bigint, similarity double, rank int"))
    for number, name in (("a", "page_id"), ("b", "related_page_id")):
        best = best.join(pages.select(F.col("_number").alias(number), F.col("page_id").alias(name)), number)
    return best.select("page_id", "related_page_id", "shared", "similarity", "rank")


def run_page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["user_id", "page_id", "event_ts", "arrival_ts", "action"]
    return page_flow(news_events(read_table(spark, data_dir, "news_log"), columns))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid news events with copies: enough for reports that count distinct values only."""
    return parse_news_log(read_table(spark, data_dir, "news_log"), []).where(F.col(REASON).isNull())


def run_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_retention(_valid(spark, data_dir).where("action = 'view'"))


def run_related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_pages(_valid(spark, data_dir))


_VIEWS = f"""views AS (SELECT * FROM ({NEWS_EVENTS_SQL})
  WHERE action = 'view' AND user_id IS NOT NULL AND page_id IS NOT NULL)"""

PAGE_FLOW_SQL = f"""
WITH {_VIEWS},
ordered AS (SELECT user_id, page_id, lead(page_id) OVER w AS next_page,
                   lead(event_ts) OVER w - event_ts <= INTERVAL 30 MINUTE AS soon
            FROM views
            WINDOW w AS (PARTITION BY user_id
                         ORDER BY event_ts, arrival_ts, topic, kafka_partition, msg_offset)),
moves AS (SELECT user_id, page_id AS from_page, CASE WHEN soon THEN next_page END AS to_page
          FROM ordered)
SELECT from_page, to_page, count(*)::BIGINT AS moves, count(DISTINCT user_id)::BIGINT AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page)::DOUBLE AS share
FROM moves GROUP BY from_page, to_page
"""

VISITOR_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, event_date FROM ({NEWS_EVENTS_SQL})
              WHERE action = 'view' AND user_id IS NOT NULL),
firsts AS (SELECT user_id, min(event_date) AS first_date FROM days GROUP BY user_id),
cohorts AS (SELECT first_date, count(*)::BIGINT AS cohort_users FROM firsts GROUP BY first_date)
SELECT first_date, (event_date - first_date)::INTEGER AS days_after,
       any_value(cohort_users) AS cohort_users, count(*)::BIGINT AS returned_users,
       count(*) / any_value(cohort_users) AS share
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_date)
GROUP BY first_date, event_date
"""

RELATED_PAGES_SQL = f"""
WITH {_VIEWS},
baskets AS (SELECT DISTINCT user_id, event_date, page_id FROM views),
sizes AS (SELECT page_id, count(*) AS n FROM baskets GROUP BY page_id),
pairs AS (SELECT x.page_id, y.page_id AS related_page_id, count(*)::BIGINT AS shared
          FROM baskets x JOIN baskets y USING (user_id, event_date)
          WHERE x.page_id <> y.page_id GROUP BY ALL HAVING count(*) >= 3)
SELECT p.page_id, related_page_id, shared, shared / (a.n + b.n - shared) AS similarity,
       row_number() OVER (PARTITION BY p.page_id
                          ORDER BY shared / (a.n + b.n - shared) DESC, shared DESC, related_page_id)::INTEGER
         AS rank
FROM pairs p JOIN sizes a ON p.page_id = a.page_id JOIN sizes b ON related_page_id = b.page_id
QUALIFY rank <= 10
"""
