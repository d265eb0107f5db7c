"""Row order of the jobs whose output is a sorted listing.

The oracle comparisons ignore order, so here each job's collected rows must equal its DuckDB
statement sorted by the job's ordering keys (every ordering ends in a unique key, so the order
is total; null placement follows Spark's: first when ascending, last when descending).
"""

from __future__ import annotations

import os

import pytest

from logflow.plans import news, search, students, text, traffic
from tests.compare import _norm
from tests.conftest import data_root, duck_for

ORDERED = {
    "word_count": (text.run_word_count, text.WORD_COUNT_SQL,
                   "n DESC NULLS LAST, word ASC NULLS FIRST"),
    "top_devices": (traffic.run_top_devices, traffic.TOP_DEVICES_SQL,
                    "up_traffic DESC NULLS LAST, down_traffic DESC NULLS LAST, "
                    "first_ts_ms DESC NULLS LAST, device_id ASC NULLS FIRST"),
    "daily_top_keywords": (search.run_daily_top_keywords, search.DAILY_TOP_KEYWORDS_SQL,
                           "total_uv DESC NULLS LAST, search_date ASC NULLS FIRST, "
                           "uv DESC NULLS LAST, keyword ASC NULLS FIRST"),
    "students_by_score": (students.run_students_by_score, students.STUDENTS_BY_SCORE_SQL,
                          "pos ASC"),
    "text_head": (text.run_text_head, text.TEXT_HEAD_SQL,
                  "file_name ASC NULLS FIRST, line_no ASC NULLS FIRST"),
    "top_pages": (news.run_top_pages, news.TOP_PAGES_SQL,
                  "pv DESC NULLS LAST, page_id ASC NULLS FIRST"),
    "page_section_views": (news.run_page_section_views, news.PAGE_SECTION_VIEWS_SQL,
                           "section_pv DESC NULLS LAST, section ASC NULLS FIRST, "
                           "rank_in_section ASC"),
    "section_daily_share": (news.run_section_daily_share, news.SECTION_DAILY_SHARE_SQL,
                            "day_pv DESC NULLS LAST, event_date ASC NULLS FIRST, "
                            "pv DESC NULLS LAST, section ASC NULLS FIRST"),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck_for(folder)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rows_come_in_listing_order(spark, data, name):
    folder, duck = data
    run, sql, order = ORDERED[name]
    got = [tuple(_norm(v) for v in r) for r in run(spark, folder).collect()]
    want = [tuple(_norm(v) for v in r)
            for r in duck.execute(f"SELECT * FROM ({sql}) ORDER BY {order}").fetchall()]
    assert got == want
