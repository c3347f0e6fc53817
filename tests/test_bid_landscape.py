"""Bid-price bands: edge prices land in the right band and unusable prices form the NULL band."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bidlens.plans import reports
from bidlens.sources import tables

from .conftest import TABLES, assert_same_rows

# Made-up bid prices for the test: band edges, just below an edge, negative, NaN,
# infinities and one too large for an exact price.
ODD_PRICES = [0.0, -0.0, 999.999999, 1000.0, 1000.000001, -0.5, -1000.0, float("nan"), float("inf"), float("-inf"), 1e30]


@pytest.fixture(scope="module")
def odd_prices(spark, sf001, scratch):
    """sf0.001 with every event's bid price replaced by one of the odd prices, in turn."""
    out = os.path.join(scratch, "odd_bid_prices")
    events = tables.bid_log(spark, sf001)
    pick = F.abs(F.xxhash64("sessionid", F.monotonically_increasing_id())) % len(ODD_PRICES)
    price = F.element_at(F.array(*[F.lit(p) for p in ODD_PRICES]), (pick + 1).cast("int"))
    events.withColumn("bidprice", price).write.parquet(tables.table_path(out, tables.BID_LOG))
    for name in TABLES:
        if name != tables.BID_LOG:
            tables.read_table(spark, sf001, name).write.parquet(tables.table_path(out, name))
    return out


def test_odd_prices_match_sql(spark, odd_prices):
    assert_same_rows(reports.bid_landscape(spark, odd_prices), reports.BID_LANDSCAPE_SQL, odd_prices)


def test_bands_and_totals(spark, odd_prices):
    rows = reports.bid_landscape(spark, odd_prices).collect()
    bands = {r.bid_price_band for r in rows}
    assert bands <= {0.0, 1000.0, -1000.0, None}
    assert None in bands
    everything = reports.funnel_totals(spark, odd_prices).collect()[0]
    assert sum(r.bids for r in rows) == everything.bids
