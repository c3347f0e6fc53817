"""What each channel brings: the ad a user saw last before a click, the price at which bids win, and clicks lost without a channel."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.dates import request_second
from bidlens.functions.rows import row_digest
from bidlens.operators.behaviour import clicks
from bidlens.operators.identity import user_key
from bidlens.session import stored

CHANNEL = "adplatformproviderid"
#: An ad counts for a click at most this many seconds later.
TOUCH_SECONDS = 1800


def impressions(events: DataFrame) -> DataFrame:
    """The events that are effective impressions."""
    return events.where((F.col("requestmode") == 2) & (F.col("iseffective") == 1))


def _timed(events: DataFrame, *more: Column | str) -> DataFrame:
    """``user_key, second, requestdate`` and ``more`` of the events with a user and a valid time."""
    rows = events.select(user_key().alias("user_key"), request_second("requestdate").alias("second"), "requestdate", *more)
    return rows.where("user_key IS NOT NULL AND second IS NOT NULL")


def last_touches(events: DataFrame) -> DataFrame:
    """``sessionid, user_key, click_at, touch_at, touch_channel``: each click with the same user's latest impression before it.

    The impression is at most 30 minutes old; one in the click's own second counts. Of several in that second, the smallest channel that
    is not NULL gets the click. Rows that repeat another row in every column are one click.

    Impressions are first reduced to one row for each user and second. Each also goes into the next stretch of 30 minutes, so a stretch
    can be searched alone and a placeholder device with most of the traffic is spread over many tasks.
    """
    clicked = _timed(clicks(events), "sessionid", row_digest(events).alias("row")).dropDuplicates(["row"])
    seen = _timed(impressions(events), CHANNEL).groupBy("user_key", "second").agg(F.struct(F.min("requestdate").alias("at"), F.min(CHANNEL).alias("channel"), F.col("second")).alias("touch"))
    stretch = F.floor(F.col("second") / TOUCH_SECONDS)
    touches = seen.select("user_key", "second", F.explode(F.array(stretch, stretch + 1)).alias("stretch"), F.lit(False).alias("is_click"), "touch")
    rows = clicked.select("user_key", "second", stretch.alias("stretch"), F.lit(True).alias("is_click"), "sessionid", "requestdate").unionByName(touches, allowMissingColumns=True)
    until_now = Window.partitionBy("user_key", "stretch").orderBy("second", "is_click").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("last", F.last("touch", ignorenulls=True).over(until_now)).where("is_click")
    recent = F.when(F.col("second") - F.col("last.second") <= TOUCH_SECONDS, F.col("last"))
    return found.select("sessionid", "user_key", F.col("requestdate").alias("click_at"), recent["at"].alias("touch_at"), recent["channel"].alias("touch_channel"))


def price_curve(events: DataFrame) -> DataFrame:
    """``adplatformproviderid, price, wins, at_risk, win_probability``: per channel, the chance that a bid of a given price wins.

    A won bid shows the market price. A lost one only shows that it was above the bid, so it counts among the bids ``at_risk`` up to its own
    price (the product-limit estimate). Bids without a finite price above 0 are left out; repeated rows count each time.

    Bids are first counted per channel and price. Running totals are built within ranges of prices and then carried from range to
    range, so a channel with very many prices needs no task of its own.
    """
    won = F.coalesce(F.col("iswin") == 1, F.lit(False))
    bids = events.where("iseffective = 1 AND isbilling = 1 AND isbid = 1").select(CHANNEL, won.alias("won"), F.when(won, F.col("winprice")).otherwise(F.col("bidprice")).alias("price"))
    known = bids.where((F.col("price") > 0) & (F.col("price") < float("inf")))
    prices = known.groupBy(CHANNEL, "price").agg(F.count_if("won").alias("wins"), F.count("*").alias("bids"))
    prices = stored(prices.repartitionByRange(CHANNEL, "price").withColumn("range", F.spark_partition_id()), "bid-prices")

    ranges = Window.partitionBy(CHANNEL).orderBy("range")
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(CHANNEL, "range").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)

    def carried(rows: DataFrame, total: Column, over: Column, name: str) -> DataFrame:
        """``rows`` with ``over`` the ranges' ``total`` in column ``name``."""
        sums = rows.groupBy(CHANNEL, "range").agg(total.alias("total")).select(F.col(CHANNEL).alias("of_channel"), F.col("range").alias("of_range"), over.alias(name))
        same = F.col(CHANNEL).eqNullSafe(F.col("of_channel")) & (F.col("range") == F.col("of_range"))
        return rows.join(sums, same).drop("of_channel", "of_range")

    from_here = F.sum("total").over(Window.partitionBy(CHANNEL).orderBy(F.desc("range")))
    counted = carried(prices, F.sum("bids"), from_here, "from_range")
    at_risk = F.col("from_range") - F.sum("bids").over(inside) + F.col("bids")
    counted = counted.withColumn("at_risk", at_risk)
    lost = counted.withColumn("lost", F.product(1 - F.col("wins") / F.col("at_risk")).over(inside))
    lost = carried(stored(lost, "bid-odds"), F.min("lost"), F.coalesce(F.product("total").over(earlier), F.lit(1.0)), "before")
    return lost.where("wins > 0").select(CHANNEL, "price", "wins", "at_risk", (1 - F.col("before") * F.col("lost")).alias("win_probability"))


START, CLICK, NONE = "start", "click", "none"


def path_steps(events: DataFrame) -> DataFrame:
    """``origin, from_channel, target, to_channel, steps``: how often users went from where to where on their way to a click.

    A path starts anew after each click and runs through the channels of all impressions up to the next click, or to ``none``. At the
    same time impressions come before clicks, and a NULL channel before others. Rows that repeat another row in every column count once.

    Only neighbouring events matter, so a user's events are searched hour by hour; each hour also knows the user's last event before it.
    """
    kind = F.when(F.col("requestmode") == 3, F.lit(CLICK)).otherwise("channel").alias("kind")
    both = events.where("requestmode IN (2, 3) AND iseffective = 1")
    timed = _timed(both, kind, F.when(F.col("requestmode") == 2, F.col(CHANNEL)).alias("channel"), row_digest(events).alias("row")).dropDuplicates(["row"])
    timed = timed.withColumn("hour", F.floor(F.col("second") / 3600)).withColumn("place", F.struct("second", F.col("kind") == CLICK, "channel", "kind"))
    timed = stored(timed.select("user_key", "hour", "place"), "path-events")

    hours = timed.groupBy("user_key", "hour").agg(F.max("place").alias("last"))
    of_user = Window.partitionBy("user_key").orderBy("hour")
    hours = hours.select("user_key", "hour", F.lag("last").over(of_user).alias("before"), (F.lead("hour").over(of_user).isNull()).alias("ends"), "last")
    in_hour = Window.partitionBy("user_key", "hour").orderBy("place")
    inside = timed.withColumn("previous", F.lag("place").over(in_hour))
    first = inside.where("previous IS NULL").drop("previous").join(hours.select("user_key", "hour", F.col("before").alias("previous")), ["user_key", "hour"])
    steps = inside.where("previous IS NOT NULL").unionByName(first).select("previous", "place")
    steps = steps.unionByName(hours.where("ends").select(F.col("last").alias("previous"), F.lit(None).cast(timed.schema["place"].dataType).alias("place")))

    shown = lambda c: F.coalesce(F.col(f"{c}.kind") == "channel", F.lit(False))
    origin = F.when(shown("previous"), "channel").otherwise(START)
    target = F.coalesce("place.kind", F.lit(NONE))
    # A click or an end without an impression before it belongs to no path.
    on_path = steps.where(shown("previous") | shown("place"))
    from_channel = F.when(shown("previous"), F.col("previous.channel"))
    return on_path.groupBy(origin.alias("origin"), from_channel.alias("from_channel"), target.alias("target"), F.col("place.channel").alias("to_channel")).agg(F.count("*").alias("steps"))


def click_chances(steps: list[tuple[object, object, int]], without: object = None) -> float:
    """The chance of getting from ``START`` to ``CLICK`` along ``(from, to, count)`` steps; steps into ``without`` end the path instead."""
    places = {place: i for i, place in enumerate(dict.fromkeys(origin for origin, _, _ in steps))}
    moves, clicked, total = np.zeros((len(places), len(places))), np.zeros(len(places)), np.zeros(len(places))
    for origin, target, count in steps:
        total[places[origin]] += count
        if target == CLICK:
            clicked[places[origin]] += count
        elif target in places and target != without:
            moves[places[origin], places[target]] += count
    chances = np.linalg.solve(np.eye(len(places)) - moves / total[:, None], clicked / total)
    return float(chances[places[START]])


def removal_effects(events: DataFrame) -> DataFrame:
    """``adplatformproviderid, removal_effect, lost_clicks``: the share and number of clicks that would be lost without each channel.

    Users' paths are a Markov chain over channels. Only the steps between channels, counted on the cluster, come to the driver:
    at most one row for each pair of channels.
    """
    spark = events.sparkSession
    place = lambda kind, channel: (channel,) if kind == "channel" else kind
    steps = [(place(r["origin"], r["from_channel"]), place(r["target"], r["to_channel"]), r["steps"]) for r in path_steps(events).collect()]
    channels = {place for step in steps for place in step[:2] if isinstance(place, tuple)}
    clicks_on_paths = sum(count for _, target, count in steps if target == CLICK)
    chance = click_chances(steps) if clicks_on_paths else 0.0
    rows = []
    for channel in sorted(channels, key=lambda c: (c[0] is not None, c[0] or 0)):
        effect = 1 - click_chances(steps, channel) / chance if chance else None
        rows.append((channel[0], effect, (effect or 0.0) * clicks_on_paths))
    return spark.createDataFrame(rows, f"{CHANNEL} int, removal_effect double, lost_clicks double")


def reach_plan(events: DataFrame) -> DataFrame:
    """``position, adplatformproviderid, users, new_users, total_users``: channels in the order in which each adds most users not yet reached.

    A channel reaches a user who saw an effective impression on it. Ties go to the smallest channel; channels that add nobody come last.

    Users are first grouped by the set of channels that reach them. The search then takes one small count for each position, of which
    the driver sees one row per channel.
    """
    spark = events.sparkSession
    seen = impressions(events).select(user_key().alias("user_key"), CHANNEL).where(f"user_key IS NOT NULL AND {CHANNEL} IS NOT NULL")
    sets = seen.groupBy("user_key").agg(F.sort_array(F.collect_set(CHANNEL)).alias("channels")).groupBy("channels").agg(F.count("*").alias("users"))
    sets = stored(sets, "channel-sets")

    def reached(by: DataFrame) -> dict[int, int]:
        return dict(map(tuple, by.select(F.explode("channels").alias("channel"), "users").groupBy("channel").agg(F.sum("users")).collect()))

    users = left = reached(sets)
    plan, total = [], 0
    while left:
        channel = min(left, key=lambda c: (-left[c], c))
        total += left[channel]
        plan.append((channel, left[channel], total))
        sets = sets.where(~F.array_contains("channels", channel))
        left = reached(sets)
    plan += [(channel, 0, total) for channel in sorted(users.keys() - {p[0] for p in plan})]
    rows = [(i, channel, users[channel], new, so_far) for i, (channel, new, so_far) in enumerate(plan, 1)]
    return spark.createDataFrame(rows, f"position int, {CHANNEL} int, users bigint, new_users bigint, total_users bigint")
