"""Approximate counts and quantiles stay inside their stated error bounds."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidlens.operators import identity
from bidlens.plans import audience, profiles, reports
from bidlens.sources import tables


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_user_estimates_within_five_percent(spark, tables_dir):
    exact = {(r.provincename, r.cityname): (r.events, r.users) for r in audience.distinct_users_by_region(spark, tables_dir).collect()}
    approx = audience.approx_distinct_users_by_region(spark, tables_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        events, users = exact[(r.provincename, r.cityname)]
        assert r.events == events
        assert abs(r.users_estimate - users) <= 0.05 * users


def test_app_user_estimates_within_five_percent(spark, tables_dir):
    events = tables.bid_log(spark, tables_dir).withColumn("user_key", identity.user_key())
    exact = {
        r.appid: (r.events, r.users)
        for r in events.groupBy("appid").agg(F.count("*").alias("events"), F.count_distinct("user_key").alias("users")).collect()
    }
    approx = audience.approx_distinct_users_by_app(spark, tables_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        events_n, users = exact[r.appid]
        assert r.events == events_n
        assert abs(r.users_estimate - users) <= 0.05 * users


def test_tag_audience_estimates_within_five_percent(spark, tables_dir):
    exact = {r.tag: r.users for r in profiles.tag_audience_sizes(spark, tables_dir).collect()}
    approx = {r.tag: r.users_estimate for r in profiles.approx_tag_audience_sizes(spark, tables_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_win_price_quantile_ranks(spark, tables_dir):
    rows = pq.read_table(
        tables.table_path(tables_dir, tables.BID_LOG), columns=["adplatformproviderid", "iswin", "winprice"]
    ).to_pylist()
    won: dict = {}
    for r in rows:
        if r["iswin"] == 1 and r["winprice"] is not None and not math.isnan(r["winprice"]):
            won.setdefault(r["adplatformproviderid"], []).append(r["winprice"])
    got = reports.approx_win_price_quantiles_by_channel(spark, tables_dir).collect()
    assert {r.adplatformproviderid for r in got} == set(won)
    for r in got:
        prices = sorted(won[r.adplatformproviderid])
        n = len(prices)
        assert r.won_rows == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (r.adplatformproviderid, q)
