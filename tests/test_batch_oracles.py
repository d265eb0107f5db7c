"""Every batch job against its DuckDB statement, on the sf0.01 tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from logflow.plans import ads, feeds, news, search, students, text, traffic, visitors
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = {
    "word_count": (text.run_word_count, text.WORD_COUNT_SQL),
    "tokenize_lines": (text.run_tokenize_lines, text.TOKENIZE_LINES_SQL),
    "text_head": (text.run_text_head, text.TEXT_HEAD_SQL),
    "top_devices": (traffic.run_top_devices, traffic.TOP_DEVICES_SQL),
    "device_traffic_summary": (traffic.run_device_traffic_summary,
                               traffic.DEVICE_TRAFFIC_SUMMARY_SQL),
    "device_daily_traffic": (traffic.run_device_daily_traffic, traffic.DEVICE_DAILY_TRAFFIC_SQL),
    "total_traffic": (traffic.run_total_traffic, traffic.TOTAL_TRAFFIC_SQL),
    "access_line_totals": (traffic.run_access_line_totals, traffic.ACCESS_LINE_TOTALS_SQL),
    "large_transfer_lines": (traffic.run_large_transfer_lines, traffic.LARGE_TRANSFER_LINES_SQL),
    "text_export": (traffic.run_text_export, traffic.TEXT_EXPORT_SQL),
    "daily_top_keywords": (search.run_daily_top_keywords, search.DAILY_TOP_KEYWORDS_SQL),
    "daily_keyword_digest": (search.run_daily_keyword_digest, search.DAILY_KEYWORD_DIGEST_SQL),
    "keyword_daily_uv": (search.run_keyword_daily_uv, search.KEYWORD_DAILY_UV_SQL),
    "keyword_day_over_day": (search.run_keyword_day_over_day, search.KEYWORD_DAY_OVER_DAY_SQL),
    "search_filter_lists": (search.run_search_filter_lists, search.SEARCH_FILTER_LISTS_SQL),
    "searches_per_city": (search.run_searches_per_city, search.SEARCHES_PER_CITY_SQL),
    "platform_city_grid": (search.run_platform_city_grid, search.PLATFORM_CITY_GRID_SQL),
    "distinct_search_lines": (search.run_distinct_search_lines, search.DISTINCT_SEARCH_LINES_SQL),
    "user_keyword_lists": (search.run_user_keyword_lists, search.USER_KEYWORD_LISTS_SQL),
    "sample_users_exact": (search.run_sample_users_exact, search.SAMPLE_USERS_EXACT_SQL),
    "merged_searches": (search.run_merged_searches, search.MERGED_SEARCHES_SQL),
    "keyword_log_vs_feed": (search.run_keyword_log_vs_feed, search.KEYWORD_LOG_VS_FEED_SQL),
    "feed_daily_top_keywords": (search.run_feed_daily_top_keywords,
                                search.FEED_DAILY_TOP_KEYWORDS_SQL),
    "users_search_and_click": (search.run_users_search_and_click,
                               search.USERS_SEARCH_AND_CLICK_SQL),
    "adult_students": (students.run_adult_students, students.ADULT_STUDENTS_SQL),
    "students_by_age": (students.run_students_by_age, students.STUDENTS_BY_AGE_SQL),
    "students_by_score": (students.run_students_by_score, students.STUDENTS_BY_SCORE_SQL),
    "score_sum_by_name": (students.run_score_sum_by_name, students.SCORE_SUM_BY_NAME_SQL),
    "student_score_join": (students.run_student_score_join, students.STUDENT_SCORE_JOIN_SQL),
    "students_with_scores": (students.run_students_with_scores,
                             students.STUDENTS_WITH_SCORES_SQL),
    "student_cogroup": (students.run_student_cogroup, students.STUDENT_COGROUP_SQL),
    "effective_blacklist": (ads.run_effective_blacklist, ads.EFFECTIVE_BLACKLIST_SQL),
    "click_blacklist_flag": (ads.run_click_blacklist_flag, ads.CLICK_BLACKLIST_FLAG_SQL),
    "blocked_click_report": (ads.run_blocked_click_report, ads.BLOCKED_CLICK_REPORT_SQL),
    "blocked_click_share": (ads.run_blocked_click_share, ads.BLOCKED_CLICK_SHARE_SQL),
    "overall_uv": (news.run_overall_uv, news.OVERALL_UV_SQL),
    "top_pages": (news.run_top_pages, news.TOP_PAGES_SQL),
    "news_daily_report": (news.run_news_daily_report, news.NEWS_DAILY_REPORT_SQL),
    "single_view_users": (news.run_single_view_users, news.SINGLE_VIEW_USERS_SQL),
    "user_daily_activity": (news.run_user_daily_activity, news.USER_DAILY_ACTIVITY_SQL),
    "page_section_views": (news.run_page_section_views, news.PAGE_SECTION_VIEWS_SQL),
    "section_daily_share": (news.run_section_daily_share, news.SECTION_DAILY_SHARE_SQL),
    "late_news_events": (news.run_late_news_events, news.LATE_NEWS_EVENTS_SQL),
    "user_sessions": (news.run_user_sessions, news.USER_SESSIONS_SQL),
    "session_daily_report": (news.run_session_daily_report, news.SESSION_DAILY_REPORT_SQL),
    "news_arrival_lag": (news.run_news_arrival_lag, news.NEWS_ARRIVAL_LAG_SQL),
    "sample_news_fraction": (news.run_sample_news_fraction, news.SAMPLE_NEWS_FRACTION_SQL),
    "feed_partition_counts": (feeds.run_feed_partition_counts, feeds.FEED_PARTITION_COUNTS_SQL),
    "feed_gaps": (feeds.run_feed_gaps, feeds.FEED_GAPS_SQL),
    "page_flow": (visitors.run_page_flow, visitors.PAGE_FLOW_SQL),
    "visitor_retention": (visitors.run_visitor_retention, visitors.VISITOR_RETENTION_SQL),
    "related_pages": (visitors.run_related_pages, visitors.RELATED_PAGES_SQL),
    "device_hourly_peak": (traffic.run_device_hourly_peak, traffic.DEVICE_HOURLY_PEAK_SQL),
    "click_flood_blacklist": (ads.run_click_flood_blacklist, ads.CLICK_FLOOD_BLACKLIST_SQL),
    "keyword_ad_clicks": (ads.run_keyword_ad_clicks, ads.KEYWORD_AD_CLICKS_SQL),
    "feed_replays": (feeds.run_feed_replays, feeds.FEED_REPLAYS_SQL),
    "ingest_quality_counts": (feeds.run_ingest_quality_counts, feeds.INGEST_QUALITY_COUNTS_SQL),
}


@pytest.fixture(scope="module")
def duck_mid(sf_mid):
    return duck_for(sf_mid)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_mid(spark, sf_mid, duck_mid, name):
    run, sql = CASES[name]
    assert_same(run(spark, sf_mid), duck_mid, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_odd(spark, odd_dir, duck_odd, name):
    run, sql = CASES[name]
    assert_same(run(spark, odd_dir), duck_odd, sql)
