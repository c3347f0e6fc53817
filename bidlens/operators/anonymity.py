"""Events that can be shared because no combination of their values comes from only a few users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.dates import request_day
from bidlens.operators.identity import user_key
from bidlens.session import stored

LEAST_USERS = 10
GROUP = ["day", "provincename", "cityname", "client", "devicetype"]
#: What is hidden of the events that are still too rare, in turn.
HIDDEN = [[], ["cityname"], ["provincename", "cityname"]]
SHARED = ["adplatformproviderid", "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin"]


def anonymous_events(events: DataFrame, least_users: int = LEAST_USERS) -> DataFrame:
    """The events in groups of at least ``least_users`` users, without IDs, addresses, sessions and exact times.

    Rows alike in day, place, operating system and device type are a group. Groups of too few users are put together with ``*`` for
    their city, then for their province too, and withheld if that isn't enough. Repeated rows stay.

    Groups are judged on their distinct users alone; each event then looks up how its group is released.
    """
    rows = events.withColumn("day", request_day("requestdate")).select(*GROUP, *SHARED, user_key().alias("user_key"))
    open_groups = stored(rows.select(*GROUP, "user_key").distinct().select(F.struct(*GROUP).alias("own"), "user_key"), "group-users")
    released = []
    for hidden in HIDDEN:
        shown = F.struct(*[F.lit("*").alias(c) if c in hidden else F.col(f"own.{c}").alias(c) for c in GROUP])
        named = open_groups.withColumn("shown", shown)
        safe = named.groupBy("shown").agg(F.count_distinct("user_key").alias("users")).where(F.col("users") >= least_users).select("shown")
        joined = stored(named.join(safe.withColumn("safe", F.lit(True)), "shown", "left"), "judged-groups")
        released.append(joined.where("safe").select("own", "shown").distinct())
        open_groups = joined.where("safe IS NULL").select("own", "user_key")
    forms = stored(reduce(DataFrame.unionByName, released), "released-groups")
    own = rows.select(F.struct(*GROUP).alias("own"), *SHARED)
    return own.join(forms, "own").select("shown.*", *SHARED)
