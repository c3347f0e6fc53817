"""From when to when each app had which name, and the name valid at each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.dates import request_second
from bidlens.functions.text import not_blank

#: An app's events are looked up in stretches of this many seconds, so a busy app is spread over many tasks.
STRETCH_SECONDS = 3600
SPAN = ["app_name", "name_from", "name_to"]


def _stretch(second: str = "second"):
    return F.floor(F.col(second) / STRETCH_SECONDS)


def name_spans(events: DataFrame, store: DataFrame) -> DataFrame:
    """``appid, app_name, name_from, name_to``: one row per app and stretch of time in which it kept one name.

    A name is seen in the events and at the ``updated_at`` of the published store, and holds from the second it is first seen until another
    one is; ``name_to`` is NULL for the last. Of names seen in the same second the smallest holds. Blank names and app IDs don't count.

    Names are first reduced to one per second, then to the changes within an hour, so few rows of an app meet in one task.
    """
    in_store = store.select("appid", F.col("app_name").alias("name"), F.date_format("updated_at", "yyyy-MM-dd HH:mm:ss").alias("at"))
    in_log = events.select("appid", F.col("appname").alias("name"), F.col("requestdate").alias("at"))
    seen = in_log.unionByName(in_store).where(not_blank("appid") & not_blank("name")).withColumn("second", request_second("at")).where("second IS NOT NULL")
    per_second = seen.groupBy("appid", "second").agg(F.min("name").alias("app_name"), F.min("at").alias("name_from"))

    def changes(rows: DataFrame, over: Window) -> DataFrame:
        before = F.lag("app_name").over(over)
        return rows.withColumn("changed", before.isNull() | (before != F.col("app_name"))).where("changed").drop("changed")

    of_app = Window.partitionBy("appid").orderBy("second")
    spans = changes(changes(per_second, Window.partitionBy("appid", _stretch()).orderBy("second")), of_app)
    return spans.select("appid", *SPAN[:2], F.lead("name_from").over(of_app).alias("name_to"))


def with_valid_name(events: DataFrame, spans: DataFrame) -> DataFrame:
    """``sessionid, appid, requestdate`` of every event, with the ``app_name, name_from, name_to`` valid at its time.

    They are NULL before the app's first name, and for events without an app ID or a valid time.

    Events and spans meet by app and hour. Each hour with events also gets the span that was valid when it began, found once per hour.
    """
    rows = events.select("sessionid", "appid", "requestdate", request_second("requestdate").alias("second"))
    dated = not_blank("appid") & F.col("second").isNotNull()
    timed = rows.where(dated).withColumn("stretch", _stretch())
    begun = spans.select("appid", request_second("name_from").alias("second"), F.struct(*SPAN).alias("span"))

    hours = timed.select("appid", "stretch").distinct().withColumn("second", F.col("stretch") * STRETCH_SECONDS)
    so_far = Window.partitionBy("appid").orderBy("second").rangeBetween(Window.unboundedPreceding, 0)
    at_start = begun.unionByName(hours, allowMissingColumns=True).withColumn("span", F.last("span", ignorenulls=True).over(so_far)).where("stretch IS NOT NULL")

    known = begun.withColumn("stretch", _stretch()).unionByName(at_start).withColumn("is_event", F.lit(False))
    until_now = Window.partitionBy("appid", "stretch").orderBy("second", "is_event", "span.name_from").rowsBetween(Window.unboundedPreceding, 0)
    met = timed.withColumn("is_event", F.lit(True)).unionByName(known, allowMissingColumns=True)
    named = met.withColumn("valid", F.last("span", ignorenulls=True).over(until_now)).where("is_event")
    result = named.select("sessionid", "appid", "requestdate", "valid.*")
    return result.unionByName(rows.where(~dated).drop("second"), allowMissingColumns=True)
