"""Every job with expected-result SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from bidlens.plans import audience, behaviour, channels, dictionaries, ingest, profiles, quality, report_jobs, reports
from bidlens.streaming import jobs as streams
from bidlens.streaming import visits

from .conftest import assert_same_rows

CHECKED = [
    (channels.last_touch_attribution, channels.LAST_TOUCH_ATTRIBUTION_SQL),
    (channels.market_price_curve, channels.MARKET_PRICE_CURVE_SQL),
    (dictionaries.app_name_history, dictionaries.APP_NAME_HISTORY_SQL),
    (profiles.audience_overlap, profiles.AUDIENCE_OVERLAP_SQL),
    (quality.event_column_profile, quality.EVENT_COLUMN_PROFILE_SQL),
    (quality.anonymous_event_export, quality.ANONYMOUS_EVENT_EXPORT_SQL),
    (visits.stream_user_visits, visits.STREAM_USER_VISITS_SQL),
    (behaviour.click_bursts, behaviour.CLICK_BURSTS_SQL),
    (behaviour.hashed_id_matches, behaviour.HASHED_ID_MATCHES_SQL),
    (streams.stream_ad_sessions, streams.STREAM_AD_SESSIONS_SQL),
    (reports.funnel_by_region, reports.FUNNEL_BY_REGION_SQL),
    (reports.funnel_by_carrier, reports.FUNNEL_BY_CARRIER_SQL),
    (reports.funnel_by_network, reports.FUNNEL_BY_NETWORK_SQL),
    (reports.funnel_by_device_type, reports.FUNNEL_BY_DEVICE_TYPE_SQL),
    (reports.funnel_by_os, reports.FUNNEL_BY_OS_SQL),
    (reports.funnel_by_advertiser, reports.FUNNEL_BY_ADVERTISER_SQL),
    (reports.funnel_by_ad_space_type, reports.FUNNEL_BY_AD_SPACE_TYPE_SQL),
    (reports.funnel_by_channel, reports.FUNNEL_BY_CHANNEL_SQL),
    (reports.funnel_by_region_as_written, reports.FUNNEL_BY_REGION_AS_WRITTEN_SQL),
    (reports.funnel_by_channel_as_written, reports.FUNNEL_BY_CHANNEL_AS_WRITTEN_SQL),
    (reports.funnel_by_app_as_written, reports.FUNNEL_BY_APP_AS_WRITTEN_SQL),
    (reports.funnel_by_app_stored_as_written, reports.FUNNEL_BY_APP_STORED_AS_WRITTEN_SQL),
    (reports.funnel_all_dimensions, reports.FUNNEL_ALL_DIMENSIONS_SQL),
    (reports.funnel_region_rollup, reports.FUNNEL_REGION_ROLLUP_SQL),
    (reports.funnel_region_rollup_as_written, reports.FUNNEL_REGION_ROLLUP_AS_WRITTEN_SQL),
    (reports.funnel_totals, reports.FUNNEL_TOTALS_SQL),
    (reports.funnel_rates_by_channel, reports.FUNNEL_RATES_BY_CHANNEL_SQL),
    (reports.funnel_by_hour, reports.FUNNEL_BY_HOUR_SQL),
    (reports.funnel_by_day_and_channel, reports.FUNNEL_BY_DAY_AND_CHANNEL_SQL),
    (reports.request_stage_flags, reports.REQUEST_STAGE_FLAGS_SQL),
    (reports.request_stage_flags_as_written, reports.REQUEST_STAGE_FLAGS_AS_WRITTEN_SQL),
    (reports.bid_outcome_flags, reports.BID_OUTCOME_FLAGS_SQL),
    (reports.bid_outcome_flags_as_written, reports.BID_OUTCOME_FLAGS_AS_WRITTEN_SQL),
    (reports.impression_click_flags, reports.IMPRESSION_CLICK_FLAGS_SQL),
    (reports.impression_click_flags_as_written, reports.IMPRESSION_CLICK_FLAGS_AS_WRITTEN_SQL),
    (reports.funnel_by_app, reports.FUNNEL_BY_APP_SQL),
    (reports.funnel_by_app_stored, reports.FUNNEL_BY_APP_STORED_SQL),
    (reports.top_apps_by_win_spend, reports.TOP_APPS_BY_WIN_SPEND_SQL),
    (reports.bid_landscape, reports.BID_LANDSCAPE_SQL),
    (report_jobs.region_count_json, report_jobs.REGION_COUNT_JSON_SQL),
    (report_jobs.region_count_jdbc, report_jobs.REGION_COUNT_JDBC_SQL),
    (report_jobs.region_funnel_jdbc, reports.FUNNEL_BY_REGION_SQL),
    (dictionaries.app_dictionary, dictionaries.APP_DICTIONARY_SQL),
    (dictionaries.stop_word_set, dictionaries.STOP_WORD_SET_SQL),
    (dictionaries.join_app_name, dictionaries.JOIN_APP_NAME_SQL),
    (dictionaries.join_app_name_as_written, dictionaries.JOIN_APP_NAME_AS_WRITTEN_SQL),
    (dictionaries.join_app_name_stored, dictionaries.JOIN_APP_NAME_STORED_SQL),
    (dictionaries.app_name_or_id, dictionaries.APP_NAME_OR_ID_SQL),
    (dictionaries.publish_app_dictionary, dictionaries.PUBLISH_APP_DICTIONARY_SQL),
    (dictionaries.dictionary_coverage, dictionaries.DICTIONARY_COVERAGE_SQL),
    (ingest.ingest_rejected_lines, ingest.INGEST_REJECTED_LINES_SQL),
    (audience.user_keys, audience.USER_KEYS_SQL),
    (audience.distinct_users_by_region, audience.DISTINCT_USERS_BY_REGION_SQL),
    (audience.user_key_prefix_mix, audience.USER_KEY_PREFIX_MIX_SQL),
    (audience.bid_log_repeat_summary, audience.BID_LOG_REPEAT_SUMMARY_SQL),
    (profiles.keyword_words, profiles.KEYWORD_WORDS_SQL),
    (profiles.tag_slot_type, profiles.TAG_SLOT_TYPE_SQL),
    (profiles.tag_slot_name, profiles.TAG_SLOT_NAME_SQL),
    (profiles.tag_channel, profiles.TAG_CHANNEL_SQL),
    (profiles.tag_app, profiles.TAG_APP_SQL),
    (profiles.tag_os, profiles.TAG_OS_SQL),
    (profiles.tag_network, profiles.TAG_NETWORK_SQL),
    (profiles.tag_carrier, profiles.TAG_CARRIER_SQL),
    (profiles.tag_keywords, profiles.TAG_KEYWORDS_SQL),
    (profiles.tag_province, profiles.TAG_PROVINCE_SQL),
    (profiles.tag_city, profiles.TAG_CITY_SQL),
    (profiles.event_tags, profiles.EVENT_TAGS_SQL),
    (profiles.user_profiles, profiles.USER_PROFILES_SQL),
    (profiles.user_profiles_as_written, profiles.USER_PROFILES_AS_WRITTEN_SQL),
    (profiles.user_top_tags, profiles.USER_TOP_TAGS_SQL),
    (profiles.tag_audience_sizes, profiles.TAG_AUDIENCE_SIZES_SQL),
    (streams.stream_region_funnel, reports.FUNNEL_BY_REGION_SQL),
    (quality.log_lateness_by_hour, quality.LOG_LATENESS_BY_HOUR_SQL),
    (quality.app_name_conflicts, quality.APP_NAME_CONFLICTS_SQL),
    (reports.session_conversion_by_channel, reports.SESSION_CONVERSION_BY_CHANNEL_SQL),
    (audience.impression_frequency, audience.IMPRESSION_FREQUENCY_SQL),
    (audience.impression_frequency_by_channel, audience.IMPRESSION_FREQUENCY_BY_CHANNEL_SQL),
    (audience.user_activity_days, audience.USER_ACTIVITY_DAYS_SQL),
    (audience.user_retention_by_first_day, audience.USER_RETENTION_BY_FIRST_DAY_SQL),
    (audience.daily_new_and_returning_users, audience.DAILY_NEW_AND_RETURNING_USERS_SQL),
    (profiles.top_keywords_by_day, profiles.TOP_KEYWORDS_BY_DAY_SQL),
    (quality.app_store_publish_diff, quality.APP_STORE_PUBLISH_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[job.__name__ for job, _ in CHECKED])
def test_matches_expected_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CHECKED, ids=[job.__name__ for job, _ in CHECKED])
def test_matches_expected_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
