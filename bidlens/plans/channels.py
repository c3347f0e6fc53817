"""Reports on what channels bring and cost, each a job of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import channels
from bidlens.plans.sql_fragments import USER_KEY, VALID_REQUEST_TIME
from bidlens.sources import tables


def last_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click: the channel whose ad the user saw last in the 30 minutes before it, so that channels are paid for what they bring."""
    return channels.last_touches(tables.bid_log(spark, tables_dir))


LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH e AS (
  SELECT DISTINCT *, {USER_KEY} AS k, strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS t
  FROM bid_log WHERE iseffective = 1 AND requestmode IN (2, 3) AND {VALID_REQUEST_TIME}
),
c AS (SELECT row_number() OVER () AS id, * FROM e WHERE requestmode = 3 AND k IS NOT NULL),
i AS (SELECT k, t, requestdate, min(adplatformproviderid) AS channel FROM e WHERE requestmode = 2 AND k IS NOT NULL GROUP BY ALL)
SELECT c.sessionid, c.k AS user_key, c.requestdate AS click_at, i.requestdate AS touch_at, i.channel AS touch_channel
FROM c LEFT JOIN i ON i.k = c.k AND i.t <= c.t AND i.t >= c.t - INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY i.t DESC NULLS LAST) = 1
"""


def market_price_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and price: the chance that a bid of that price wins, learned from won and lost bids."""
    return channels.price_curve(tables.bid_log(spark, tables_dir))


MARKET_PRICE_CURVE_SQL = """
WITH b AS (
  SELECT adplatformproviderid AS c, coalesce(iswin = 1, false) AS won, CASE WHEN iswin = 1 THEN winprice ELSE bidprice END AS price
  FROM bid_log WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1
),
p AS (SELECT c, price, count_if(won) AS wins, count(*) AS n FROM b WHERE price > 0 AND isfinite(price) GROUP BY ALL),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY c ORDER BY price DESC) AS BIGINT) AS at_risk FROM p)
SELECT c, price, wins, at_risk, 1 - product(1 - wins / at_risk) OVER (PARTITION BY c ORDER BY price) AS win_probability
FROM r QUALIFY wins > 0
"""


def channel_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: the clicks that would be lost if it vanished, crediting all channels on the way to a click."""
    return channels.removal_effects(tables.bid_log(spark, tables_dir))


def channel_reach_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: its place in the order in which each adds most users not yet reached, to decide where to buy ads first."""
    return channels.reach_plan(tables.bid_log(spark, tables_dir))
