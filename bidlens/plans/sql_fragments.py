"""Pieces of the DuckDB expected-result SQL that the plan modules check their queries against.

They restate the report rules in plain SQL, written independently of the DataFrame
code, over views named after the stored tables (``bid_log``, ``app_dict_lines``,
``app_store``, ``stop_words``, ``log_lines``).
"""

from __future__ import annotations

from bidlens.operators.identity import ID_PREFIXES


def not_blank(x: str) -> str:
    """SQL truth of "holds a character that is not Java white space"."""
    return (
        f"coalesce(regexp_matches({x}, "
        r"'[^\t\n\x0B\f\r\x1C-\x1F\p{Z}]|[\x{A0}\x{2007}\x{202F}]'), false)"
    )


def money(cond: str, price: str) -> str:
    """SQL of an exact price total over matching rows, divided by 1000, 0.0 when none."""
    return (
        f"(coalesce(CAST(sum(CASE WHEN {cond} THEN TRY_CAST({price} AS DECIMAL(28,6)) END) AS DOUBLE), 0.0)"
        f" + coalesce(sum(CASE WHEN {cond} AND NOT isnan({price})"
        f" AND TRY_CAST({price} AS DECIMAL(28,6)) IS NULL THEN {price} END), 0.0)) / 1000"
    )


STANDARD_FUNNEL = f"""
  CAST(count_if(coalesce(requestmode = 1 AND processnode >= 1, false)) AS BIGINT) AS raw_requests,
  CAST(count_if(coalesce(requestmode = 1 AND processnode >= 2, false)) AS BIGINT) AS valid_requests,
  CAST(count_if(coalesce(requestmode = 1 AND processnode = 3, false)) AS BIGINT) AS ad_requests,
  CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false)) AS BIGINT) AS bids,
  CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0, false)) AS BIGINT) AS wins,
  CAST(count_if(coalesce(requestmode = 2 AND iseffective = 1, false)) AS BIGINT) AS impressions,
  CAST(count_if(coalesce(requestmode = 3 AND iseffective = 1, false)) AS BIGINT) AS clicks,
  {money("iseffective = 1 AND isbilling = 1 AND iswin = 1", "winprice")} AS win_spend,
  {money("iseffective = 1 AND isbilling = 1 AND iswin = 1", "adpayment")} AS ad_payment"""

_AW_WIN = (
    "coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1"
    " AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0"
)
_AW_IMPRESSION = "(coalesce(iseffective, 0) = 2 AND coalesce(processnode, 0) = 1)"

AS_WRITTEN_FUNNEL = f"""
  CAST(count_if(coalesce(coalesce(iseffective, 0) = 1 AND coalesce(processnode, 0) IN (2, 3), false)) AS BIGINT) AS raw_requests,
  CAST(count_if(coalesce(coalesce(iseffective, 0) = 1 AND coalesce(processnode, 0) IN (2, 3), false)) AS BIGINT) AS valid_requests,
  CAST(count_if(coalesce(coalesce(iseffective, 0) = 1 AND coalesce(processnode, 0) IN (1, 3), false)) AS BIGINT) AS ad_requests,
  CAST(count_if(coalesce(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1, false)) AS BIGINT) AS bids,
  CAST(count_if(coalesce({_AW_WIN}, false)) AS BIGINT) AS wins,
  CAST(count_if(coalesce({_AW_IMPRESSION}, false)) AS BIGINT) AS impressions,
  CAST(count_if(coalesce(NOT {_AW_IMPRESSION}, false)) AS BIGINT) AS clicks,
  {money(_AW_WIN, "winprice")} AS win_spend,
  {money(_AW_WIN, "adpayment")} AS ad_payment"""

# DuckDB lists are 1-based: field 4 is f[5], field 1 is f[2].
APP_DICTIONARY = """
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
"""

VALID_REQUEST_TIME = (
    "coalesce(regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
    " AND try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)"
)


USER_KEY = (
    "CASE "
    + " ".join(f"WHEN {not_blank(c)} THEN '{p}' || {c}" for c, p in ID_PREFIXES)
    + " END"
)
