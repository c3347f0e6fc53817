"""Text form of funnel reports: ``key , m1,m2,...,m9``.

The key is followed by space-comma-space, then the nine metrics joined by commas in text
order (money before impressions and clicks). Every value prints as a double in its
shortest exact form with a fractional digit (``3.0``, ``0.25``) and in scientific form
from 10^7 (``1.0E7``); Spark's double-to-string cast produces exactly these forms. A
NULL key prints as ``null``. A two-part key is joined with the same ``' , '``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.operators.funnel import TEXT_ORDER

KEY_SEPARATOR = " , "
NULL_TEXT = "null"


def _key_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT))


def funnel_lines(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One ``line`` per report row."""
    values = F.concat_ws(",", *[F.col(m).cast("double").cast("string") for m in TEXT_ORDER])
    parts = [_key_text(k) for k in keys] + [values]
    return report.select(F.concat_ws(KEY_SEPARATOR, *parts).alias("line"))
