"""User behaviour over the ad-event table, each a job of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import behaviour
from bidlens.operators.identity import user_key
from bidlens.plans import profiles
from bidlens.plans.sql_fragments import USER_KEY, VALID_REQUEST_TIME, not_blank
from bidlens.sources import tables


def click_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with a click: clicks, the most of them within 60 seconds, and when that span began. Exposes click fraud."""
    return behaviour.click_bursts(tables.bid_log(spark, tables_dir))


CLICK_BURSTS_SQL = f"""
WITH c AS (
  SELECT {USER_KEY} AS k, strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS t, requestdate
  FROM (SELECT DISTINCT * FROM bid_log WHERE requestmode = 3 AND iseffective = 1 AND {VALID_REQUEST_TIME})
),
s AS (
  SELECT k, requestdate, count(*) OVER (PARTITION BY k ORDER BY t RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n
  FROM c WHERE k IS NOT NULL
),
p AS (SELECT k, count(*) AS clicks, max(n) AS peak FROM s GROUP BY k)
SELECT p.k AS user_key, p.clicks, p.peak AS peak_clicks, min(s.requestdate) AS peak_start
FROM p JOIN s ON s.k = p.k AND s.n = p.peak GROUP BY ALL
"""


def user_home_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: the geohash cell with most of their events, for audiences by neighbourhood."""
    return behaviour.home_cells(tables.bid_log(spark, tables_dir))


def hashed_id_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashed device ID: the plain ID with that digest, so that users seen only by hash join their known device."""
    return behaviour.hashed_id_matches(tables.bid_log(spark, tables_dir))


_HASHED = " UNION ALL ".join(
    f"SELECT '{i}' AS id_type, '{h}' AS hash_type, translate({i}{h}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS hashed_id"
    f" FROM bid_log WHERE {not_blank(i + h)}"
    for i in behaviour.PLAIN_IDS
    for h in behaviour.HASHES
)
_PLAIN = " UNION ALL ".join(
    f"SELECT '{i}' AS id_type, '{h}' AS hash_type, {h}({i}) AS hashed_id, min({i}) AS plain_id FROM bid_log WHERE {not_blank(i)} GROUP BY ALL"
    for i in behaviour.PLAIN_IDS
    for h in behaviour.HASHES
)
HASHED_ID_MATCHES_SQL = f"""
SELECT id_type, hash_type, hashed_id, plain_id, events
FROM (SELECT id_type, hash_type, hashed_id, count(*) AS events FROM ({_HASHED}) GROUP BY ALL)
LEFT JOIN ({_PLAIN}) USING (id_type, hash_type, hashed_id)
"""


def lookalike_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user who never clicked: how much their profile resembles those of users who did, to widen an audience."""
    clicked = behaviour.clicks(tables.bid_log(spark, tables_dir)).select(user_key().alias("user_key"))
    return behaviour.lookalikes(profiles.user_profiles(spark, tables_dir), clicked)
