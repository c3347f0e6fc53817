"""Resolve the app name of each ad event from its own name and a lookup table.

Three resolutions are in use:

* ``standard``: the event's own ``appname`` when not blank, else the dictionary name of
  its ``appid``, else the literal ``unknow``.
* ``as_written`` (the app report's own rule): a blank ``appname`` stays as it is; a
  non-blank one is replaced by the dictionary name of the ``appid``, or ``unknow``.
* for tagging: own name, else the dictionary name of a non-blank ``appid``, else the
  ``appid`` itself; NULL when both are blank.

A dictionary hit with an empty name is still a hit. The lookup is a left equi-join on
``appid``, without a hint: Spark broadcasts a lookup table of moderate size. A larger one is
joined by a shuffle, in which Spark splits a hot app ID if the table is read from storage
(``session.stored``) rather than aggregated in the same query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import not_blank

UNKNOWN_APP = "unknow"  # the literal the app reports print for an app ID not in the dictionary

STANDARD = "standard"
AS_WRITTEN = "as_written"


def _lookup(events: DataFrame, table: DataFrame, name_col: str) -> DataFrame:
    right = table.select(
        F.col("appid").alias("_lookup_appid"),
        F.col(name_col).alias("_lookup_name"),
        F.lit(True).alias("_lookup_hit"),
    )
    return events.join(right, events["appid"] == right["_lookup_appid"], "left")


def with_app_name(events: DataFrame, dictionary: DataFrame, rules: str = STANDARD) -> DataFrame:
    """Add ``app_name`` resolved through the dictionary ``(appid, dict_name)``."""
    joined = _lookup(events, dictionary, "dict_name")
    hit = F.coalesce(F.col("_lookup_hit"), F.lit(False))
    looked_up = F.when(hit, F.col("_lookup_name")).otherwise(F.lit(UNKNOWN_APP))
    own = F.col("appname")
    if rules == STANDARD:
        name = F.when(not_blank(own), own).otherwise(looked_up)
    elif rules == AS_WRITTEN:
        name = F.when(not_blank(own), looked_up).otherwise(own)
    else:
        raise ValueError(f"unknown rules {rules!r}")
    return joined.withColumn("app_name", name).drop("_lookup_appid", "_lookup_name", "_lookup_hit")


def with_stored_app_name(events: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``app_name``: own name when not blank, else the published store's name, else NULL."""
    joined = _lookup(events, store, "app_name")
    own = F.col("appname")
    name = F.when(not_blank(own), own).otherwise(F.col("_lookup_name"))
    return joined.withColumn("app_name", name).drop("_lookup_appid", "_lookup_name", "_lookup_hit")


def with_stored_app_name_as_written(events: DataFrame, store: DataFrame) -> DataFrame:
    """The stored-name rule of the app text report: look up non-blank names, keep blank ones.

    A miss gives NULL, so misses and NULL names share one NULL key.
    """
    joined = _lookup(events, store, "app_name")
    own = F.col("appname")
    name = F.when(not_blank(own), F.col("_lookup_name")).otherwise(own)
    return joined.withColumn("app_name", name).drop("_lookup_appid", "_lookup_name", "_lookup_hit")


def with_app_name_or_id(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``app_name`` for tagging: own name, dictionary name, the app ID, or NULL."""
    joined = _lookup(events, dictionary, "dict_name")
    own, appid = F.col("appname"), F.col("appid")
    hit = F.coalesce(F.col("_lookup_hit"), F.lit(False))
    name = (
        F.when(not_blank(own), own)
        .when(not_blank(appid), F.when(hit, F.col("_lookup_name")).otherwise(appid))
    )
    return joined.withColumn("app_name", name).drop("_lookup_appid", "_lookup_name", "_lookup_hit")
