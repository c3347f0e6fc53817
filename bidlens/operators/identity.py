"""Who an ad event belongs to: one prefixed device ID per event.

An event carries up to 15 device IDs: IMEI, MAC, IDFA, OpenUDID and Android ID, each
raw, MD5-hashed and SHA1-hashed. The user key is the first non-blank one in the
priority order below, written with its type prefix. IDs are used verbatim and never
linked here; ``bidlens.operators.linking`` joins IDs seen together into persons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import not_blank

# Device-ID columns in user-key priority order, with the prefix each key is written with.
ID_PREFIXES: list[tuple[str, str]] = [
    ("imei", "IM:"),
    ("mac", "MC:"),
    ("idfa", "ID:"),
    ("openudid", "OD:"),
    ("androidid", "AOD:"),
    ("imeimd5", "MD5IM:"),
    ("macmd5", "MD5MC:"),
    ("idfamd5", "MD5ID:"),
    ("openudidmd5", "MD5OD:"),
    ("androididmd5", "MD5AOD:"),
    ("imeisha1", "SHIM:"),
    ("macsha1", "SHMC:"),
    ("idfasha1", "SHID:"),
    ("openudidsha1", "SHOD:"),
    ("androididsha1", "SHAOD:"),
]
ID_COLUMNS = [c for c, _ in ID_PREFIXES]
NO_KEY_TYPE = "none"


def prefixed_id(column: str, prefix: str) -> Column:
    """``prefix + id`` when the ID is not blank, else NULL."""
    return F.when(not_blank(column), F.concat(F.lit(prefix), F.col(column)))


def user_key() -> Column:
    """The first non-blank device ID with its prefix; NULL when all 15 are blank."""
    return F.coalesce(*[prefixed_id(c, p) for c, p in ID_PREFIXES])


def has_device_id() -> Column:
    """Filter condition: some ID column is neither NULL nor ''.

    This is the cheap pre-filter of the profile job. Written as a plain OR of ``!= ''``
    comparisons it reaches the Parquet reader as a pushed-down filter, which can skip
    row groups. It is NULL (a failed filter) when every ID is NULL. A row whose only IDs
    are white space passes it but still has no user key, so callers also drop NULL keys.
    """
    cond = None
    for c in ID_COLUMNS:
        cmp = F.col(c) != ""
        cond = cmp if cond is None else cond | cmp
    return cond


def identified_events(events: DataFrame) -> DataFrame:
    """Events with a device ID, keyed: adds ``user_key`` and drops rows without one."""
    return (
        events.where(has_device_id())
        .withColumn("user_key", user_key())
        .where(F.col("user_key").isNotNull())
    )


def key_type(key: Column) -> Column:
    """The type prefix of a user key without its colon, or ``none`` for NULL."""
    return F.coalesce(F.substring_index(key, ":", 1), F.lit(NO_KEY_TYPE))


def user_keys(events: DataFrame) -> DataFrame:
    """Per event: ``sessionid`` and ``user_key``."""
    return events.select("sessionid", user_key().alias("user_key"))
