"""User keys and audience counts over the ad-event table, each a job of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.dates import request_day
from bidlens.functions.rows import row_digest
from bidlens.operators import identity
from bidlens.operators.profiles import distinct_estimate
from bidlens.plans.sql_fragments import USER_KEY, VALID_REQUEST_TIME
from bidlens.sources import tables


def user_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: ``sessionid`` and its prefixed ``user_key`` (NULL without a device ID)."""
    return identity.user_keys(tables.bid_log(spark, tables_dir))


USER_KEYS_SQL = f"SELECT sessionid, {USER_KEY} AS user_key FROM bid_log"


def distinct_users_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province and city: events and distinct user keys.

    The distinct count is planned as two aggregations (region + key, then region), so a
    region holding most of the traffic is still spread over its users.
    """
    events = tables.bid_log(spark, tables_dir).withColumn("user_key", identity.user_key())
    return events.groupBy("provincename", "cityname").agg(
        F.count("*").alias("events"), F.count_distinct("user_key").alias("users")
    )


DISTINCT_USERS_BY_REGION_SQL = f"""
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT {USER_KEY}) AS BIGINT) AS users
FROM bid_log GROUP BY provincename, cityname
"""


def approx_distinct_users_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province and city: exact events and a sketch estimate of distinct users."""
    events = tables.bid_log(spark, tables_dir).withColumn("user_key", identity.user_key())
    return events.groupBy("provincename", "cityname").agg(
        F.count("*").alias("events"),
        distinct_estimate("user_key").alias("users_estimate"),
    )


def approx_distinct_users_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app ID: exact events and a sketch estimate of distinct users."""
    events = tables.bid_log(spark, tables_dir).withColumn("user_key", identity.user_key())
    return events.groupBy("appid").agg(
        F.count("*").alias("events"),
        distinct_estimate("user_key").alias("users_estimate"),
    )


def user_key_prefix_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device-ID type that became the user key: events and distinct users (``none`` for no key)."""
    key = identity.user_key()
    events = tables.bid_log(spark, tables_dir).select(key.alias("user_key"))
    return events.groupBy(identity.key_type(F.col("user_key")).alias("key_type")).agg(
        F.count("*").alias("events"), F.count_distinct("user_key").alias("users")
    )


USER_KEY_PREFIX_MIX_SQL = f"""
SELECT coalesce(split_part(k, ':', 1), 'none') AS key_type,
  CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT k) AS BIGINT) AS users
FROM (SELECT {USER_KEY} AS k FROM bid_log) GROUP BY 1
"""


def impression_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often users saw ads: per impression count ``k``, the users with exactly ``k``.

    An impression is a standard one (``requestmode`` 2 and ``iseffective`` 1) on an
    event with a user key. Users without impressions are not listed. The first
    aggregation runs per user with partial counts, so a heavy user costs one row per
    task; the second works on one row per user.
    """
    events = tables.bid_log(spark, tables_dir)
    shown = events.where((F.col("requestmode") == 2) & (F.col("iseffective") == 1))
    per_user = (
        shown.select(identity.user_key().alias("user_key"))
        .where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(F.count("*").alias("impressions"))
    )
    return per_user.groupBy("impressions").agg(
        F.count("*").alias("users"), F.sum("impressions").cast("bigint").alias("total_impressions")
    )


IMPRESSION_FREQUENCY_SQL = f"""
SELECT impressions, CAST(count(*) AS BIGINT) AS users, CAST(sum(impressions) AS BIGINT) AS total_impressions
FROM (
  SELECT k, count(*) AS impressions FROM (
    SELECT {USER_KEY} AS k FROM bid_log WHERE requestmode = 2 AND iseffective = 1
  ) WHERE k IS NOT NULL GROUP BY k
) GROUP BY impressions
"""


def impression_frequency_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and impression count ``k``: the users who saw exactly ``k`` standard impressions there.

    The same rule as ``impression_frequency``, counted within each channel
    (``adplatformproviderid``), since frequency caps are usually set per supply channel.
    Both aggregations are partial before their shuffles.
    """
    events = tables.bid_log(spark, tables_dir)
    shown = events.where((F.col("requestmode") == 2) & (F.col("iseffective") == 1))
    per_user = (
        shown.select("adplatformproviderid", identity.user_key().alias("user_key"))
        .where(F.col("user_key").isNotNull())
        .groupBy("adplatformproviderid", "user_key")
        .agg(F.count("*").alias("impressions"))
    )
    return per_user.groupBy("adplatformproviderid", "impressions").agg(
        F.count("*").alias("users"), F.sum("impressions").cast("bigint").alias("total_impressions")
    )


IMPRESSION_FREQUENCY_BY_CHANNEL_SQL = f"""
SELECT adplatformproviderid, impressions, CAST(count(*) AS BIGINT) AS users,
  CAST(sum(impressions) AS BIGINT) AS total_impressions
FROM (
  SELECT adplatformproviderid, k, count(*) AS impressions FROM (
    SELECT adplatformproviderid, {USER_KEY} AS k FROM bid_log WHERE requestmode = 2 AND iseffective = 1
  ) WHERE k IS NOT NULL GROUP BY adplatformproviderid, k
) GROUP BY adplatformproviderid, impressions
"""


def user_activity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user key: distinct valid request days, and the first and last of them.

    Events without a user key or with an invalid request time are left out. The days
    are reduced per ``(user, day)`` before the per-user step, so a heavy user costs one
    row per day and task.
    """
    events = tables.bid_log(spark, tables_dir).select(
        identity.user_key().alias("user_key"), request_day("requestdate").alias("day")
    )
    per_day = events.where(F.col("user_key").isNotNull() & F.col("day").isNotNull()).distinct()
    return per_day.groupBy("user_key").agg(
        F.count("*").alias("active_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


USER_ACTIVITY_DAYS_SQL = f"""
SELECT k AS user_key, CAST(count(DISTINCT d) AS BIGINT) AS active_days, min(d) AS first_day, max(d) AS last_day
FROM (
  SELECT {USER_KEY} AS k, substr(requestdate, 1, 10) AS d FROM bid_log WHERE {VALID_REQUEST_TIME}
) WHERE k IS NOT NULL GROUP BY k
"""


def _active_days_with_first(events: DataFrame) -> DataFrame:
    """One row per (user key, valid request day) the user is active, with the user's first day.

    Each user's distinct days are gathered with a map-side partial set, so the one
    shuffle on the user key moves at most one row per user and task, and a heavy user's
    set holds no more than the calendar days covered.
    """
    keyed = events.select(identity.user_key().alias("user_key"), request_day("requestdate").alias("day"))
    per_user = (
        keyed.where(F.col("user_key").isNotNull() & F.col("day").isNotNull())
        .groupBy("user_key")
        .agg(F.array_sort(F.collect_set("day")).alias("days"))
    )
    return per_user.select(F.element_at("days", 1).alias("first_day"), F.explode("days").alias("day"))


def user_retention_by_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-cohort retention: users first seen on a day, and how many are active ``k`` days later.

    A user key belongs to the cohort of its first valid request day. For every day the
    user is active, ``days_since_first`` is the distance to that first day, so offset 0
    holds the whole cohort (``cohort_users``) and ``retained_share`` is
    ``users / cohort_users``. Events without a user key or with an invalid request time
    are left out.

    One shuffle on the user key builds each user's day set; the cohort step runs on one
    row per (user, active day), and the final table has at most days x days rows.
    """
    active = _active_days_with_first(tables.bid_log(spark, tables_dir)).select(
        "first_day", F.datediff(F.to_date("day"), F.to_date("first_day")).alias("days_since_first")
    )
    cohorts = active.groupBy("first_day", "days_since_first").agg(F.count("*").alias("users"))
    cohort_size = F.max("users").over(Window.partitionBy("first_day"))
    return cohorts.select(
        "first_day",
        "days_since_first",
        "users",
        cohort_size.alias("cohort_users"),
        (F.col("users") / cohort_size).alias("retained_share"),
    )


USER_RETENTION_BY_FIRST_DAY_SQL = f"""
WITH d AS (
  SELECT DISTINCT k, dd FROM (
    SELECT {USER_KEY} AS k, substr(requestdate, 1, 10) AS dd FROM bid_log WHERE {VALID_REQUEST_TIME}
  ) WHERE k IS NOT NULL
),
f AS (SELECT k, min(dd) AS first_day FROM d GROUP BY k),
c AS (
  SELECT f.first_day, CAST(date_diff('day', CAST(f.first_day AS DATE), CAST(d.dd AS DATE)) AS INT) AS days_since_first,
    CAST(count(*) AS BIGINT) AS users
  FROM d JOIN f USING (k) GROUP BY 1, 2
)
SELECT first_day, days_since_first, users,
  CAST(max(users) OVER (PARTITION BY first_day) AS BIGINT) AS cohort_users,
  users / max(users) OVER (PARTITION BY first_day) AS retained_share
FROM c
"""


def daily_new_and_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid request day: active user keys, those seen for the first time, and returning ones.

    A user is new on its first valid request day and returning on every later day it is
    active; ``active_users = new_users + returning_users``. Events without a user key or
    with an invalid request time are left out. Same single user-key shuffle as the
    retention report, then a partial count per day.
    """
    active = _active_days_with_first(tables.bid_log(spark, tables_dir))
    is_new = (F.col("day") == F.col("first_day")).cast("bigint")
    return active.groupBy("day").agg(
        F.count("*").alias("active_users"),
        F.sum(is_new).alias("new_users"),
        F.sum(1 - is_new).alias("returning_users"),
    )


DAILY_NEW_AND_RETURNING_USERS_SQL = f"""
WITH d AS (
  SELECT DISTINCT k, dd FROM (
    SELECT {USER_KEY} AS k, substr(requestdate, 1, 10) AS dd FROM bid_log WHERE {VALID_REQUEST_TIME}
  ) WHERE k IS NOT NULL
),
f AS (SELECT k, min(dd) AS first_day FROM d GROUP BY k)
SELECT d.dd AS day, CAST(count(*) AS BIGINT) AS active_users,
  CAST(count(*) FILTER (WHERE d.dd = f.first_day) AS BIGINT) AS new_users,
  CAST(count(*) FILTER (WHERE d.dd > f.first_day) AS BIGINT) AS returning_users
FROM d JOIN f USING (k) GROUP BY d.dd
"""


def repeat_summary(events: DataFrame) -> DataFrame:
    """``(total_rows, distinct_rows, repeated_rows)`` of a table, in one scan.

    Rows are counted per 32-byte digest of all their columns, so wide rows never cross the network.
    """
    zero = F.lit(0).cast("bigint")
    per_row = events.groupBy(row_digest(events)).agg(F.count("*").alias("n"))
    totals = per_row.agg(F.coalesce(F.sum("n"), zero).alias("total_rows"), F.count("*").alias("distinct_rows"))
    return totals.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def bid_log_repeat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: total rows, distinct rows over all 85 columns, and the repeats between them."""
    return repeat_summary(tables.bid_log(spark, tables_dir))


BID_LOG_REPEAT_SUMMARY_SQL = """
SELECT total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows
FROM (SELECT CAST(count(*) AS BIGINT) AS total_rows FROM bid_log),
     (SELECT CAST(count(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT * FROM bid_log))
"""
