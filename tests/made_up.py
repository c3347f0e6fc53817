"""Small event tables that tests make up."""

from __future__ import annotations

from bidlens.schema import EVENT_SCHEMA


def events(spark, rows: list[dict]):
    """Events made up for a test; columns not given are NULL."""
    names = EVENT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], EVENT_SCHEMA)


def shown(user: str, at: str, channel: int | None, **more) -> dict:
    return {"sessionid": f"{user}-{at}", "imei": user, "requestdate": f"2026-11-05 {at}", "requestmode": 2, "iseffective": 1, "adplatformproviderid": channel, **more}


def clicked(user: str, at: str, **more) -> dict:
    return shown(user, at, None, **more) | {"requestmode": 3}
