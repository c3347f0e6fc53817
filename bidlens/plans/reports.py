"""Funnel reports over the ad-event table, each a job of ``(spark, tables_dir)``.

Every report is one scan of ``bid_log`` (pruned to the columns it needs), a partial
aggregate in each task and one shuffle on the report key. The expected-result SQL beside
each job restates its result for DuckDB over the same stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.dates import request_day, request_hour
from bidlens.operators import funnel as fn
from bidlens.operators.app_names import (
    with_app_name,
    with_stored_app_name,
    with_stored_app_name_as_written,
)
from bidlens.plans.sql_fragments import (
    APP_DICTIONARY,
    AS_WRITTEN_FUNNEL,
    STANDARD_FUNNEL,
    VALID_REQUEST_TIME,
    money,
    not_blank,
)
from bidlens.sources import side_inputs, tables

# Report dimensions of the all-dimension funnel: name and event column.
DIMENSIONS = [
    ("province", "provincename"),
    ("carrier", "ispname"),
    ("network", "networkmannername"),
    ("device_type", "devicetype"),
    ("os", "client"),
    ("channel", "adplatformproviderid"),
]


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.bid_log(spark, tables_dir)


def _dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return side_inputs.app_dictionary(tables.app_dict_lines(spark, tables_dir))


# --- standard funnel by one dimension -------------------------------------------------


def funnel_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per province and city."""
    return fn.funnel(_events(spark, tables_dir), ["provincename", "cityname"])


FUNNEL_BY_REGION_SQL = f"SELECT provincename, cityname, {STANDARD_FUNNEL} FROM bid_log GROUP BY ALL"


def funnel_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per carrier name."""
    return fn.funnel(_events(spark, tables_dir), ["ispname"])


FUNNEL_BY_CARRIER_SQL = f"SELECT ispname, {STANDARD_FUNNEL} FROM bid_log GROUP BY ALL"


def funnel_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per network type name."""
    return fn.funnel(_events(spark, tables_dir), ["networkmannername"])


FUNNEL_BY_NETWORK_SQL = f"SELECT networkmannername, {STANDARD_FUNNEL} FROM bid_log GROUP BY ALL"


def funnel_by_device_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per device type code."""
    return fn.funnel(_events(spark, tables_dir), ["devicetype"])


FUNNEL_BY_DEVICE_TYPE_SQL = f"SELECT devicetype, {STANDARD_FUNNEL} FROM bid_log GROUP BY ALL"


def funnel_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per operating-system code."""
    return fn.funnel(_events(spark, tables_dir), ["client"])


FUNNEL_BY_OS_SQL = f"SELECT client, {STANDARD_FUNNEL} FROM bid_log GROUP BY ALL"


def funnel_by_advertiser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per advertiser ID: what each advertiser bought, was shown and paid.

    A billing view of the same nine metrics; the aggregate is partial before the one
    shuffle on the advertiser ID, so a house advertiser with most of the traffic costs
    one row per task.
    """
    return fn.funnel(_events(spark, tables_dir), ["advertisersid"])


FUNNEL_BY_ADVERTISER_SQL = f"SELECT advertisersid, {STANDARD_FUNNEL} FROM bid_log GROUP BY ALL"


def funnel_by_ad_space_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per ad-space type name (banner, interstitial, ...) for placement analysis."""
    return fn.funnel(_events(spark, tables_dir), ["adspacetypename"])


FUNNEL_BY_AD_SPACE_TYPE_SQL = f"SELECT adspacetypename, {STANDARD_FUNNEL} FROM bid_log GROUP BY ALL"


def funnel_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per channel (``adplatformproviderid``)."""
    return fn.funnel(_events(spark, tables_dir), ["adplatformproviderid"])


FUNNEL_BY_CHANNEL_SQL = f"SELECT adplatformproviderid, {STANDARD_FUNNEL} FROM bid_log GROUP BY ALL"


def funnel_by_region_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-written funnel per province and city, as rows."""
    return fn.funnel(_events(spark, tables_dir), ["provincename", "cityname"], fn.AS_WRITTEN)


FUNNEL_BY_REGION_AS_WRITTEN_SQL = (
    f"SELECT provincename, cityname, {AS_WRITTEN_FUNNEL} FROM bid_log GROUP BY ALL"
)


# --- several dimensions, rollups and totals -------------------------------------------


def funnel_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel for six dimensions in one scan: ``(dimension, value, metrics)``.

    One grouping set per dimension: Spark expands each row once per dimension inside
    the scan's codegen stage and aggregates partially before a single shuffle, instead
    of reading the table six times.
    """
    events = _events(spark, tables_dir)
    cols = [c for _, c in DIMENSIONS]
    grouped = events.groupingSets([[c] for c in cols], *cols).agg(
        F.grouping_id().alias("_gid"), *fn.funnel_aggregates()
    )
    n = len(cols)
    dimension = None
    value = None
    for i, (name, c) in enumerate(DIMENSIONS):
        gid = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        hit = F.col("_gid") == gid
        dimension = F.when(hit, F.lit(name)) if dimension is None else dimension.when(hit, F.lit(name))
        text = F.col(c).cast("string")
        value = F.when(hit, text) if value is None else value.when(hit, text)
    return grouped.select(dimension.alias("dimension"), value.alias("value"), *fn.METRICS)


FUNNEL_ALL_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, CAST({c} AS VARCHAR) AS value, {STANDARD_FUNNEL} "
    f"FROM bid_log GROUP BY {c}"
    for name, c in DIMENSIONS
)


def _region_rollup(events: DataFrame, rules: str) -> DataFrame:
    grouped = events.rollup("provincename", "cityname").agg(
        F.grouping_id().alias("_gid"), *fn.funnel_aggregates(rules)
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("city"))
        .when(F.col("_gid") == 1, F.lit("province"))
        .otherwise(F.lit("total"))
    )
    return grouped.select(level.alias("level"), "provincename", "cityname", *fn.METRICS)


def funnel_region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per city, with province subtotals and a grand total (``level``)."""
    return _region_rollup(_events(spark, tables_dir), fn.STANDARD)


def funnel_region_rollup_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-written funnel per city, with province subtotals and a grand total (``level``)."""
    return _region_rollup(_events(spark, tables_dir), fn.AS_WRITTEN)


FUNNEL_REGION_ROLLUP_AS_WRITTEN_SQL = f"""
SELECT 'city' AS level, provincename, cityname, {AS_WRITTEN_FUNNEL} FROM bid_log GROUP BY provincename, cityname
UNION ALL
SELECT 'province', provincename, NULL, {AS_WRITTEN_FUNNEL} FROM bid_log GROUP BY provincename
UNION ALL
SELECT 'total', NULL, NULL, {AS_WRITTEN_FUNNEL} FROM bid_log
"""


FUNNEL_REGION_ROLLUP_SQL = f"""
SELECT 'city' AS level, provincename, cityname, {STANDARD_FUNNEL} FROM bid_log GROUP BY provincename, cityname
UNION ALL
SELECT 'province', provincename, NULL, {STANDARD_FUNNEL} FROM bid_log GROUP BY provincename
UNION ALL
SELECT 'total', NULL, NULL, {STANDARD_FUNNEL} FROM bid_log
"""


def funnel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the event count and the nine standard metrics over the whole log."""
    events = _events(spark, tables_dir)
    return events.agg(F.count("*").alias("events"), *fn.funnel_aggregates())


FUNNEL_TOTALS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS events, {STANDARD_FUNNEL} FROM bid_log"


def funnel_rates_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: bids, wins, impressions, clicks, win rate and click rate (NULL on 0/0)."""
    report = fn.funnel(_events(spark, tables_dir), ["adplatformproviderid"])
    return report.select(
        "adplatformproviderid",
        "bids",
        "wins",
        "impressions",
        "clicks",
        F.when(F.col("bids") > 0, F.col("wins") / F.col("bids")).alias("win_rate"),
        F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")).alias("click_rate"),
    )


FUNNEL_RATES_BY_CHANNEL_SQL = f"""
SELECT adplatformproviderid, bids, wins, impressions, clicks,
  CASE WHEN bids > 0 THEN wins / bids END AS win_rate,
  CASE WHEN impressions > 0 THEN clicks / impressions END AS click_rate
FROM (SELECT adplatformproviderid, {STANDARD_FUNNEL} FROM bid_log GROUP BY ALL)
"""


def funnel_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per request hour; invalid request times form the NULL hour."""
    events = _events(spark, tables_dir)
    return fn.funnel(events, [request_hour("requestdate").alias("hour")])


FUNNEL_BY_HOUR_SQL = f"""
SELECT CASE WHEN {VALID_REQUEST_TIME} THEN substr(requestdate, 1, 13) || ':00:00' END AS hour,
  {STANDARD_FUNNEL}
FROM bid_log GROUP BY 1
"""


def funnel_by_day_and_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per request day and channel."""
    events = _events(spark, tables_dir)
    return fn.funnel(events, [request_day("requestdate").alias("day"), "adplatformproviderid"])


FUNNEL_BY_DAY_AND_CHANNEL_SQL = f"""
SELECT CASE WHEN {VALID_REQUEST_TIME} THEN substr(requestdate, 1, 10) END AS day,
  adplatformproviderid, {STANDARD_FUNNEL}
FROM bid_log GROUP BY 1, 2
"""


# --- per-event flags ------------------------------------------------------------------


def request_stage_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: raw, valid and ad request as 0/1 under the standard rules."""
    return fn.request_stage_flags(_events(spark, tables_dir), fn.STANDARD)


REQUEST_STAGE_FLAGS_SQL = """
SELECT sessionid,
  CAST(coalesce(requestmode = 1 AND processnode >= 1, false) AS INTEGER) AS raw_request,
  CAST(coalesce(requestmode = 1 AND processnode >= 2, false) AS INTEGER) AS valid_request,
  CAST(coalesce(requestmode = 1 AND processnode = 3, false) AS INTEGER) AS ad_request
FROM bid_log
"""


def request_stage_flags_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: raw, valid and ad request as 0/1 the way the text reports count them."""
    return fn.request_stage_flags(_events(spark, tables_dir), fn.AS_WRITTEN)


REQUEST_STAGE_FLAGS_AS_WRITTEN_SQL = """
SELECT sessionid,
  CAST(coalesce(iseffective, 0) = 1 AND coalesce(processnode, 0) IN (2, 3) AS INTEGER) AS raw_request,
  CAST(coalesce(iseffective, 0) = 1 AND coalesce(processnode, 0) IN (2, 3) AS INTEGER) AS valid_request,
  CAST(coalesce(iseffective, 0) = 1 AND coalesce(processnode, 0) IN (1, 3) AS INTEGER) AS ad_request
FROM bid_log
"""


def bid_outcome_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: bid and win as 0/1 and the scaled win price and payment (standard rules)."""
    return fn.bid_outcome_flags(_events(spark, tables_dir), fn.STANDARD)


BID_OUTCOME_FLAGS_SQL = """
SELECT sessionid,
  CAST(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false) AS INTEGER) AS bid,
  CAST(coalesce(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0, false) AS INTEGER) AS win,
  CASE WHEN coalesce(iseffective = 1 AND isbilling = 1 AND iswin = 1, false) AND NOT isnan(winprice)
       THEN winprice / 1000 ELSE 0.0 END AS win_spend,
  CASE WHEN coalesce(iseffective = 1 AND isbilling = 1 AND iswin = 1, false) AND NOT isnan(adpayment)
       THEN adpayment / 1000 ELSE 0.0 END AS ad_payment
FROM bid_log
"""


def bid_outcome_flags_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: bid and win as 0/1 and the scaled prices the way the text reports count them."""
    return fn.bid_outcome_flags(_events(spark, tables_dir), fn.AS_WRITTEN)


_AW_BID = "coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1"
_AW_WIN = f"{_AW_BID} AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0"

BID_OUTCOME_FLAGS_AS_WRITTEN_SQL = f"""
SELECT sessionid,
  CAST({_AW_BID} AS INTEGER) AS bid,
  CAST({_AW_WIN} AS INTEGER) AS win,
  CASE WHEN {_AW_WIN} AND NOT isnan(coalesce(winprice, 0)) THEN coalesce(winprice, 0) / 1000 ELSE 0.0 END AS win_spend,
  CASE WHEN {_AW_WIN} AND NOT isnan(coalesce(adpayment, 0)) THEN coalesce(adpayment, 0) / 1000 ELSE 0.0 END AS ad_payment
FROM bid_log
"""


def impression_click_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: effective impression and click as 0/1 under the standard rules."""
    return fn.impression_click_flags(_events(spark, tables_dir), fn.STANDARD)


IMPRESSION_CLICK_FLAGS_SQL = """
SELECT sessionid,
  CAST(coalesce(requestmode = 2 AND iseffective = 1, false) AS INTEGER) AS impression,
  CAST(coalesce(requestmode = 3 AND iseffective = 1, false) AS INTEGER) AS click
FROM bid_log
"""


def impression_click_flags_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: impression and click as 0/1 the way the text reports count them."""
    return fn.impression_click_flags(_events(spark, tables_dir), fn.AS_WRITTEN)


IMPRESSION_CLICK_FLAGS_AS_WRITTEN_SQL = """
SELECT sessionid,
  CAST(coalesce(iseffective, 0) = 2 AND coalesce(processnode, 0) = 1 AS INTEGER) AS impression,
  CAST(NOT (coalesce(iseffective, 0) = 2 AND coalesce(processnode, 0) = 1) AS INTEGER) AS click
FROM bid_log
"""


# --- app reports ----------------------------------------------------------------------


def funnel_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per resolved app name; blank names come from the dictionary file."""
    named = with_app_name(_events(spark, tables_dir), _dictionary(spark, tables_dir), fn.STANDARD)
    return fn.funnel(named, ["app_name"])


FUNNEL_BY_APP_SQL = f"""
SELECT app_name, {STANDARD_FUNNEL}
FROM (
  SELECT b.*, CASE WHEN {not_blank("b.appname")} THEN b.appname
                   WHEN d.appid IS NOT NULL THEN d.dict_name ELSE 'unknow' END AS app_name
  FROM bid_log b LEFT JOIN ({APP_DICTIONARY}) d ON b.appid = d.appid
) GROUP BY app_name
"""


def funnel_by_app_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per app name; blank names come from the published store, misses are NULL."""
    named = with_stored_app_name(_events(spark, tables_dir), tables.app_store(spark, tables_dir))
    return fn.funnel(named, ["app_name"])


FUNNEL_BY_APP_STORED_SQL = f"""
SELECT app_name, {STANDARD_FUNNEL}
FROM (
  SELECT b.*, CASE WHEN {not_blank("b.appname")} THEN b.appname ELSE s.app_name END AS app_name
  FROM bid_log b LEFT JOIN app_store s ON b.appid = s.appid
) GROUP BY app_name
"""


def bid_landscape(spark: SparkSession, tables_dir: str, band_width: int = 1000) -> DataFrame:
    """Win rate per bid-price band: how often bids at each price level won, and what wins cost.

    Only standard bids count. A bid falls into the band ``[low, low + band_width)`` of its
    exact bid price; a NULL, NaN, infinite or oversized bid price forms the NULL band.
    ``wins`` are the bids that also count as standard wins, ``win_rate`` is
    ``wins / bids`` and ``win_spend`` is the exact win-price total of those wins divided
    by 1000, as in the funnel. One partial aggregate before the shuffle on the band, so
    a crowded price level costs one row per task.
    """
    p = fn.predicates()
    # The standard bid predicate without its NULL guard (a filter drops NULL itself),
    # so the comparisons reach the Parquet scan.
    plain_bid = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1)
    bids = _events(spark, tables_dir).where(plain_bid)
    price = fn.exact_price("bidprice")
    band = (F.floor(price / band_width) * band_width).cast("double")
    won = p.win
    per_band = bids.groupBy(band.alias("bid_price_band")).agg(
        F.count("*").alias("bids"),
        F.count_if(won).alias("wins"),
        fn.money_total(won, "winprice").alias("win_spend"),
    )
    return per_band.select(
        "bid_price_band", "bids", "wins", (F.col("wins") / F.col("bids")).alias("win_rate"), "win_spend"
    )


_STANDARD_WIN = "coalesce(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0, false)"
BID_LANDSCAPE_SQL = f"""
SELECT CAST(floor(TRY_CAST(bidprice AS DECIMAL(28,6)) / 1000) * 1000 AS DOUBLE) AS bid_price_band,
  CAST(count(*) AS BIGINT) AS bids,
  CAST(count_if({_STANDARD_WIN}) AS BIGINT) AS wins,
  count_if({_STANDARD_WIN}) / count(*) AS win_rate,
  {money(_STANDARD_WIN, "winprice")} AS win_spend
FROM bid_log
WHERE coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false)
GROUP BY 1
"""


def top_apps_by_win_spend(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` apps with the highest standard win spend, ties by name: ``(rank, app_name, win_spend, wins)``.

    The top-k is a distributed ``orderBy().limit()``: each task keeps its best ``k``
    groups and only those reach the final merge.
    """
    events = _events(spark, tables_dir).select(
        "appid", "appname", "iseffective", "isbilling", "iswin", "adorderid", "winprice"
    )
    named = with_app_name(events, _dictionary(spark, tables_dir), fn.STANDARD)
    p = fn.predicates(fn.STANDARD)
    per_app = named.groupBy("app_name").agg(
        fn.money_total(p.win_money, "winprice").alias("win_spend"),
        F.count_if(p.win).alias("wins"),
    )
    top = per_app.orderBy(F.col("win_spend").desc(), F.col("app_name").asc()).limit(k)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("win_spend").desc(), F.col("app_name").asc()))
        .cast("int")
        .alias("rank"),
        "app_name",
        "win_spend",
        "wins",
    )


TOP_APPS_BY_WIN_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY win_spend DESC, app_name ASC) AS INTEGER) AS rank,
  app_name, win_spend, wins
FROM (
  SELECT app_name,
    {money("iseffective = 1 AND isbilling = 1 AND iswin = 1", "winprice")} AS win_spend,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0, false)) AS BIGINT) AS wins
  FROM (
    SELECT b.*, CASE WHEN {not_blank("b.appname")} THEN b.appname
                     WHEN d.appid IS NOT NULL THEN d.dict_name ELSE 'unknow' END AS app_name
    FROM bid_log b LEFT JOIN ({APP_DICTIONARY}) d ON b.appid = d.appid
  ) GROUP BY app_name
) ORDER BY win_spend DESC, app_name ASC LIMIT 20
"""


def funnel_by_channel_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-written funnel per channel, as rows (the channel text report before formatting)."""
    return fn.funnel(_events(spark, tables_dir), ["adplatformproviderid"], fn.AS_WRITTEN)


FUNNEL_BY_CHANNEL_AS_WRITTEN_SQL = (
    f"SELECT adplatformproviderid, {AS_WRITTEN_FUNNEL} FROM bid_log GROUP BY ALL"
)


def funnel_by_app_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-written funnel per app name under the app report's dictionary rule, as rows."""
    named = with_app_name(_events(spark, tables_dir), _dictionary(spark, tables_dir), fn.AS_WRITTEN)
    return fn.funnel(named, ["app_name"], fn.AS_WRITTEN)


FUNNEL_BY_APP_AS_WRITTEN_SQL = f"""
SELECT app_name, {AS_WRITTEN_FUNNEL}
FROM (
  SELECT b.*, CASE WHEN NOT {not_blank("b.appname")} THEN b.appname
                   WHEN d.appid IS NOT NULL THEN d.dict_name ELSE 'unknow' END AS app_name
  FROM bid_log b LEFT JOIN ({APP_DICTIONARY}) d ON b.appid = d.appid
) GROUP BY app_name
"""


def funnel_by_app_stored_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-written funnel per app name looked up in the published store, as rows."""
    named = with_stored_app_name_as_written(_events(spark, tables_dir), tables.app_store(spark, tables_dir))
    return fn.funnel(named, ["app_name"], fn.AS_WRITTEN)


FUNNEL_BY_APP_STORED_AS_WRITTEN_SQL = f"""
SELECT app_name, {AS_WRITTEN_FUNNEL}
FROM (
  SELECT b.*, CASE WHEN {not_blank("b.appname")} THEN s.app_name ELSE b.appname END AS app_name
  FROM bid_log b LEFT JOIN app_store s ON b.appid = s.appid
) GROUP BY app_name
"""


def session_conversion_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, how many ad sessions got a request, an effective impression and click.

    ``sessionid`` ties the request, impression and click rows of one ad session. Each
    session is reduced to flags first (one partial aggregate, one shuffle on the session
    ID), then counted per channel - the smallest channel ID among its rows. Orphan
    sessions have an impression or click row but no request row.
    """
    events = _events(spark, tables_dir)
    mode, eff = F.col("requestmode"), F.col("iseffective")
    per_session = events.groupBy("sessionid").agg(
        F.min("adplatformproviderid").alias("adplatformproviderid"),
        F.bool_or(F.coalesce(mode == 1, F.lit(False))).alias("requested"),
        F.bool_or(F.coalesce((mode == 2) & (eff == 1), F.lit(False))).alias("shown"),
        F.bool_or(F.coalesce((mode == 3) & (eff == 1), F.lit(False))).alias("clicked"),
        F.bool_or(F.coalesce(mode.isin(2, 3), F.lit(False))).alias("followed"),
    )
    return per_session.groupBy("adplatformproviderid").agg(
        F.count("*").alias("sessions"),
        F.count_if("requested").alias("requested_sessions"),
        F.count_if("shown").alias("shown_sessions"),
        F.count_if("clicked").alias("clicked_sessions"),
        F.count_if(F.col("followed") & ~F.col("requested")).alias("orphan_sessions"),
    )


SESSION_CONVERSION_BY_CHANNEL_SQL = """
SELECT adplatformproviderid, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count_if(requested) AS BIGINT) AS requested_sessions,
  CAST(count_if(shown) AS BIGINT) AS shown_sessions,
  CAST(count_if(clicked) AS BIGINT) AS clicked_sessions,
  CAST(count_if(followed AND NOT requested) AS BIGINT) AS orphan_sessions
FROM (
  SELECT sessionid, min(adplatformproviderid) AS adplatformproviderid,
    bool_or(coalesce(requestmode = 1, false)) AS requested,
    bool_or(coalesce(requestmode = 2 AND iseffective = 1, false)) AS shown,
    bool_or(coalesce(requestmode = 3 AND iseffective = 1, false)) AS clicked,
    bool_or(coalesce(requestmode IN (2, 3), false)) AS followed
  FROM bid_log GROUP BY sessionid
) GROUP BY adplatformproviderid
"""


# --- counts, quantiles and ad-hoc SQL -------------------------------------------------


def count_by_region(events: DataFrame) -> DataFrame:
    """Events per province and city: ``(provincename, cityname, cts)``, no filter."""
    return events.groupBy("provincename", "cityname").agg(F.count("*").alias("cts"))


REGION_COUNT_SQL = (
    "SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS cts FROM bid_log GROUP BY ALL"
)


def approx_win_price_quantiles_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel with won rows: their count and approximate p50 / p90 / p99 win price.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with accuracy
    10000 the rank error is at most n / 10000. Each percentile is a price of the group.
    """
    events = _events(spark, tables_dir)
    won = events.where((F.col("iswin") == 1) & F.col("winprice").isNotNull() & ~F.isnan("winprice"))
    q = F.percentile_approx("winprice", [0.5, 0.9, 0.99], 10000)
    return (
        won.groupBy("adplatformproviderid")
        .agg(F.count("*").alias("won_rows"), q.alias("_q"))
        .select(
            "adplatformproviderid",
            "won_rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


LOG_VIEW = "log"

# An example of caller SQL over the ``log`` view: how widely and at what price each carrier's users are bid on.
DEFAULT_LOG_SQL = """
SELECT ispname, count(DISTINCT appid) AS apps, count(*) AS bids, median(bidprice) AS median_bid
FROM log WHERE isbid = 1 AND bidprice > 0 AND NOT isnan(bidprice) GROUP BY ispname
"""


def sql_over_log(events: DataFrame, sql: str) -> DataFrame:
    """Register ``events`` as the temporary view ``log`` and run ``sql`` over it."""
    events.createOrReplaceTempView(LOG_VIEW)
    return events.sparkSession.sql(sql)


def log_sql_query(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_LOG_SQL) -> DataFrame:
    """Caller SQL over the ad-event table registered as ``log``."""
    return sql_over_log(_events(spark, tables_dir), sql)
