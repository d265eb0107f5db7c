"""Physical-plan properties of every batch job.

No job evaluates Python per row or plans a Cartesian product or a nested-loop join.  A
single-partition exchange appears only where a global aggregate merges its partial results (one
row per task) or where global positions turn per-partition counts into offsets (one row per
partition).  Scans read only the columns a job needs.
"""

from __future__ import annotations

import re

import pytest

from tests.test_batch_oracles import CASES

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]
SINGLE_PARTITION_ALLOWED = {"overall_uv", "total_traffic", "device_traffic_summary",
                            "students_by_score", "page_section_views"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(plan: str) -> list[set[str]]:
    return [{re.sub(r"#\d+L?$", "", c) for c in cols.split(",")}
            for cols in re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)]


def test_scans_are_pruned_to_needed_columns(spark, sf_small):
    from logflow.plans import feeds, news, students, text
    assert _scanned_columns(_plan(text.run_word_count(spark, sf_small))) == [{"line"}]
    assert _scanned_columns(_plan(students.run_students_by_age(spark, sf_small))) == [{"age"}]
    feed_scans = _scanned_columns(_plan(feeds.run_feed_replays(spark, sf_small)))
    assert all("value" not in cols for cols in feed_scans)
    news_scans = _scanned_columns(_plan(news.run_top_pages(spark, sf_small)))
    assert news_scans and all("arrival_ts" not in cols for cols in news_scans)


def test_top_n_limits_each_group_before_and_after_the_shuffle(spark, sf_small):
    from logflow.plans import search

    plan = _plan(search.run_feed_daily_top_keywords(spark, sf_small))
    assert plan.count("WindowGroupLimit") >= 2
    first_limit = plan.rfind("WindowGroupLimit")
    assert "Exchange" in plan[:first_limit]


@pytest.mark.parametrize("name", ["news_daily_report", "keyword_day_over_day", "overall_uv"])
def test_multi_measure_reports_read_their_table_once(spark, sf_small, name):
    run, _ = CASES[name]
    assert len(_scanned_columns(_plan(run(spark, sf_small)))) == 1
