"""Hot keys: one device ID and one app ID on a third of all events; results stay exact."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bidlens.plans import audience, channels, dictionaries, profiles, reports
from bidlens.sources import tables

from .conftest import TABLES, assert_same_rows
from .test_linking import brute_force_persons

HOT_IMEI = "000000000000000"
HOT_APP = "XRX0000001"


@pytest.fixture(scope="module")
def skewed(spark, sf01, scratch):
    """sf0.01 with every third event moved onto one IMEI and one app ID."""
    out = os.path.join(scratch, "skewed")
    events = tables.bid_log(spark, sf01)
    hot = F.xxhash64("sessionid", F.monotonically_increasing_id()) % 3 == 0
    skewed_events = events.withColumn("imei", F.when(hot, F.lit(HOT_IMEI)).otherwise(F.col("imei"))).withColumn(
        "appid", F.when(hot, F.lit(HOT_APP)).otherwise(F.col("appid"))
    )
    skewed_events.write.parquet(tables.table_path(out, tables.BID_LOG))
    for name in TABLES:
        if name != tables.BID_LOG:
            tables.read_table(spark, sf01, name).write.parquet(tables.table_path(out, name))
    return out


@pytest.mark.parametrize(
    "job,sql",
    [
        (reports.funnel_by_app, reports.FUNNEL_BY_APP_SQL),
        (channels.last_touch_attribution, channels.LAST_TOUCH_ATTRIBUTION_SQL),
        (dictionaries.app_name_history, dictionaries.APP_NAME_HISTORY_SQL),
        (audience.distinct_users_by_region, audience.DISTINCT_USERS_BY_REGION_SQL),
        (audience.impression_frequency_by_channel, audience.IMPRESSION_FREQUENCY_BY_CHANNEL_SQL),
        (audience.user_retention_by_first_day, audience.USER_RETENTION_BY_FIRST_DAY_SQL),
        (audience.daily_new_and_returning_users, audience.DAILY_NEW_AND_RETURNING_USERS_SQL),
        (profiles.user_profiles, profiles.USER_PROFILES_SQL),
        (profiles.user_top_tags, profiles.USER_TOP_TAGS_SQL),
        (profiles.tag_audience_sizes, profiles.TAG_AUDIENCE_SIZES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
def test_exact_under_skew(spark, skewed, job, sql):
    assert_same_rows(job(spark, skewed), sql, skewed)


def test_linking_under_skew(spark, skewed):
    got = {r.user_key: r.person_key for r in profiles.linked_user_keys(spark, skewed).collect()}
    want = brute_force_persons(tables.table_path(skewed, tables.BID_LOG))
    assert got == want
    hot_person = got[f"IM:{HOT_IMEI}"]
    assert sum(1 for p in got.values() if p == hot_person) > len(got) // 10
