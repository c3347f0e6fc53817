"""Request-time text: validation and hour / day buckets without a time-zone round trip.

Request times are stored as ``yyyy-MM-dd HH:mm:ss`` text. A value is valid only in
exactly that layout and when it names a real calendar date and time; anything else
(NULL, '', slashes, missing zero padding, 24:00:00, February 30) is invalid. Buckets
are cut from the text itself, so no session time zone or daylight-saving gap can move
a row to another hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUEST_DATE_FORMAT = "yyyy-MM-dd"
# The exact layout, with the clock part limited to 00:00:00 - 23:59:59.
_LAYOUT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_request_time(c: Column | str) -> Column:
    """True for text in the exact layout that names a real date and time; never NULL.

    The clock part is checked by the layout and the calendar date by a date parse, so
    no time zone takes part: a local time inside a daylight-saving gap is still valid.
    """
    s = _col(c)
    date = F.try_to_date(F.substring(s, 1, 10), REQUEST_DATE_FORMAT)
    return F.coalesce(s.rlike(_LAYOUT) & date.isNotNull(), F.lit(False))


def request_hour(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:00:00`` of a valid request time, NULL otherwise."""
    s = _col(c)
    return F.when(is_valid_request_time(s), F.concat(F.substring(s, 1, 13), F.lit(":00:00")))


def request_day(c: Column | str) -> Column:
    """``yyyy-MM-dd`` of a valid request time, NULL otherwise."""
    s = _col(c)
    return F.when(is_valid_request_time(s), F.substring(s, 1, 10))


def request_second(c: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a valid request time, each day having 86,400; NULL otherwise."""
    s = _col(c)
    day = F.unix_date(F.try_to_date(F.substring(s, 1, 10), REQUEST_DATE_FORMAT)).cast("long")
    hour, minute, second = (F.substring(s, start, 2).try_cast("long") for start in (12, 15, 18))
    return F.when(is_valid_request_time(s), day * 86400 + hour * 3600 + minute * 60 + second)
