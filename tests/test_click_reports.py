"""Click-log reports compared with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from plover.plans import clicks
from plover.plans import clicks_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (clicks.top_ads_per_province, sql.TOP_ADS_PER_PROVINCE),
    (clicks.ad_counts_nested_by_province, sql.AD_COUNTS_NESTED_BY_PROVINCE),
    (clicks.parse_click_fields, sql.PARSE_CLICK_FIELDS),
    (clicks.ingest_click_log, sql.INGEST_CLICK_LOG),
    (clicks.quarantine_click_lines, sql.QUARANTINE_CLICK_LINES),
    (clicks.ingest_line_counters, sql.INGEST_LINE_COUNTERS),
    (clicks.dedup_click_log, sql.DEDUP_CLICK_LOG),
    (clicks.heavy_click_users, sql.HEAVY_CLICK_USERS),
    (clicks.clicks_for_province, sql.CLICKS_FOR_PROVINCE),
    (clicks.clicks_per_city, sql.CLICKS_PER_CITY),
    (clicks.province_click_share, sql.PROVINCE_CLICK_SHARE),
    (clicks.daily_active_users_per_province, sql.DAILY_ACTIVE_USERS_PER_PROVINCE),
    (clicks.late_arrival_report, sql.LATE_ARRIVAL_REPORT),
    (clicks.file_ingest_audit, sql.FILE_INGEST_AUDIT),
    (clicks.first_last_click_per_user, sql.FIRST_LAST_CLICK_PER_USER),
    (clicks.daily_peak_ad_clicks_per_province, sql.DAILY_PEAK_AD_CLICKS_PER_PROVINCE),
    (clicks.user_click_sessions, sql.USER_CLICK_SESSIONS),
    (clicks.ad_label_lookup, sql.AD_LABEL_LOOKUP),
    (clicks.clicks_by_category_per_province, sql.CLICKS_BY_CATEGORY_PER_PROVINCE),
    (clicks.province_category_grid, sql.PROVINCE_CATEGORY_GRID),
    (clicks.advertiser_click_ranking, sql.ADVERTISER_CLICK_RANKING),
    (clicks.export_clicks_as_text, sql.EXPORT_CLICKS_AS_TEXT),
    (clicks.compact_click_files, sql.UNCHANGED_CLICK_LOG),
    (clicks.rebalance_clicks, sql.UNCHANGED_CLICK_LOG),
    (clicks.retry_file_report, sql.RETRY_FILE_REPORT),
    (clicks.province_spelling_variants, sql.PROVINCE_SPELLING_VARIANTS),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), query, sf001)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), query, odd_dir)
