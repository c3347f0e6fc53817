"""Last touches, price curves and removal effects on hand-worked cases and against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bidlens.operators import channels
from bidlens.sources import tables

from .made_up import clicked, events, shown


def test_last_touch_takes_the_latest_ad_of_the_last_half_hour(spark):
    rows = [
        shown("a", "10:00:00", 1), shown("a", "10:10:00", 5), shown("a", "10:10:00", 3), shown("a", "10:10:00", None),
        clicked("a", "10:10:00"), clicked("a", "10:40:00"), clicked("a", "10:40:01"), clicked("a", "09:59:59"),
        clicked("b", "10:10:00"), shown("b", "10:09:00", None), clicked("", "10:10:00"), clicked("a", "bad"),
    ]
    rows += [rows[4]]  # an exact repeat is the same click
    got = {(r["user_key"], r["click_at"][11:]): (r["touch_at"] and r["touch_at"][11:], r["touch_channel"]) for r in channels.last_touches(events(spark, rows)).collect()}
    assert got == {
        ("IM:a", "10:10:00"): ("10:10:00", 3), ("IM:a", "10:40:00"): ("10:10:00", 3), ("IM:a", "10:40:01"): (None, None),
        ("IM:a", "09:59:59"): (None, None), ("IM:b", "10:10:00"): ("10:09:00", None),
    }


def test_price_curve_of_a_hand_worked_channel(spark):
    bid = lambda won, price, channel=1: {"sessionid": "s", "iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": won, "adplatformproviderid": channel, "winprice" if won else "bidprice": price}
    rows = [bid(1, 10.0), bid(0, 10.0), bid(1, 20.0), bid(1, 20.0), bid(0, 30.0), bid(1, 5.0, None), bid(0, float("inf")), bid(None, 0.0), bid(1, float("nan"))]
    got = sorted((r[0] or 0, *r[1:4], round(r[4], 12)) for r in channels.price_curve(events(spark, rows)).collect())
    assert got == [(0, 5.0, 1, 1, 1.0), (1, 10.0, 1, 5, 0.2), (1, 20.0, 2, 3, round(1 - 0.8 / 3, 12))]
    assert channels.price_curve(events(spark, rows).where("false")).count() == 0


def test_price_curve_never_falls_over_many_ranges(spark):
    # One channel whose prices need many ranges, checked with running totals over all of them.
    prices = spark.range(4000).select(
        F.lit(1).alias("iseffective"), F.lit(1).alias("isbilling"), F.lit(1).alias("isbid"), (F.col("id") % 3 == 0).cast("int").alias("iswin"),
        F.lit(7).alias("adplatformproviderid"), (F.col("id") * 37 % 1009 + 1).cast("double").alias("winprice"), (F.col("id") * 53 % 997 + 1).cast("double").alias("bidprice"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(tuple(r)[1:] for r in channels.price_curve(prices).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    seen = Counter((r["winprice"] if r["iswin"] else r["bidprice"], r["iswin"]) for r in prices.collect())
    left, lost = 4000, 1.0
    want = []
    for price in sorted({p for p, _ in seen}):
        wins = seen[price, 1]
        lost *= 1 - wins / left
        if wins:
            want.append((price, wins, left, 1 - lost))
        left -= wins + seen[price, 0]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-9 for g, w in zip(got, want))
    assert all(a[3] <= b[3] for a, b in zip(got, got[1:]))


def test_removing_a_channel_in_a_small_chain(spark):
    rows = [
        shown("a", "10:00:00", 1), shown("a", "13:00:00", 2), clicked("a", "13:00:00"),  # 1 > 2 > click
        shown("b", "10:00:00", 1),  # 1 > none
        shown("c", "10:00:00", 2), clicked("c", "10:00:01"), clicked("c", "10:00:02"), shown("c", "10:00:03", None),  # 2 > click; NULL > none
    ]
    got = {r[0]: (round(r[1], 9), round(r[2], 9)) for r in channels.removal_effects(events(spark, [*rows, rows[0]])).collect()}
    # Of four paths two click. Without 1 only start > 2 > click is left: a quarter instead of a half.
    assert got == {1: (0.5, 1.0), 2: (1.0, 2.0), None: (0.0, 0.0)}
    no_clicks = channels.removal_effects(events(spark, rows[3:4])).collect()
    assert [tuple(r) for r in no_clicks] == [(1, None, 0.0)]
    assert channels.removal_effects(events(spark, rows[2:3])).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_path_steps_equal_walking_through_each_user(spark, data_root, table_set):
    log = tables.bid_log(spark, os.path.join(data_root, table_set))
    picked = log.where("requestmode IN (2, 3) AND iseffective = 1").distinct()
    timed = channels._timed(picked, "requestmode", channels.CHANNEL)
    users = defaultdict(list)
    for user, second, _, mode, channel in timed.collect():
        users[user].append((second, mode, channel is not None and mode == 2, (channel if mode == 2 else None) or 0))
    want: Counter = Counter()
    for visits in users.values():
        at = "start"
        for _, mode, known, channel in sorted(visits):
            if mode == 2:
                to = channel if known else None
                want[at, to] += 1
                at = to
            elif at != "start":
                want[at, "click"] += 1
                at = "start"
        if at != "start":
            want[at, "none"] += 1
    name = lambda kind, channel: channel if kind == "channel" else kind
    got = {(name(r["origin"], r["from_channel"]), name(r["target"], r["to_channel"])): r["steps"] for r in channels.path_steps(log).collect()}
    assert got == dict(want)


def test_a_placeholder_device_is_spread_over_many_tasks(spark):
    rows = [shown("0" * 15, f"{h:02d}:{m:02d}:00", 1) for h in range(24) for m in range(0, 60, 5)] + [clicked("0" * 15, f"{h:02d}:{m:02d}:30") for h in range(24) for m in range(60)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = channels.last_touches(events(spark, rows)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in spread) == 24 * 60 and max(r["count"] for r in spread) < 24 * 60 / 2


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_reach_plan_equals_greedy_search_over_user_sets(spark, data_root, table_set):
    log = tables.bid_log(spark, os.path.join(data_root, table_set))
    reached = defaultdict(set)
    for user, channel in channels.impressions(log).select(channels.user_key(), channels.CHANNEL).distinct().collect():
        if user is not None and channel is not None:
            reached[channel].add(user)
    want, known = [], set()
    while len(want) < len(reached):
        placed = {row[1] for row in want}
        channel = min(reached.keys() - placed, key=lambda c: (-len(reached[c] - known), c))
        new = len(reached[channel] - known)
        known |= reached[channel]
        want.append((len(want) + 1, channel, len(reached[channel]), new, len(known)))
    assert [tuple(r) for r in channels.reach_plan(log).orderBy("position").collect()] == want
    assert channels.reach_plan(log.where("false")).count() == 0
