"""The nine-metric funnel under both rule sets, hand-worked cases and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidlens.operators import funnel as fn
from bidlens.sinks.report_text import funnel_lines

INPUT = "requestmode int, processnode int, iseffective int, isbilling int, isbid int, iswin int, adorderid int, winprice double, adpayment double"

# (case, input row, standard metrics, as-written metrics); metrics in result-column order.
CASES = [
    ("raw request", (1, 1, 1, 0, 0, 0, 0, 0.0, 0.0), (1, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 1, 0, 0, 0, 1, 0, 0)),
    ("lost bid", (1, 2, 1, 1, 1, 0, 0, 0.0, 0.0), (1, 1, 0, 1, 0, 0, 0, 0, 0), (1, 1, 0, 1, 0, 0, 1, 0, 0)),
    ("won bid", (1, 3, 1, 1, 1, 1, 7, 2000.0, 1000.0), (1, 1, 1, 1, 1, 0, 0, 2, 1), (1, 1, 1, 1, 1, 0, 1, 2, 1)),
    ("not effective", (1, 3, 0, 1, 1, 1, 7, 2000.0, 1000.0), (1, 1, 1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 1, 0, 0)),
    ("impression, win without a bid", (2, 3, 1, 1, 0, 1, 7, 3000.0, 1500.0), (0, 0, 0, 0, 1, 1, 0, 3, 1.5), (1, 1, 1, 0, 0, 0, 1, 0, 0)),
    ("click, win without an order", (3, 0, 1, 1, 1, 1, 0, 500.0, 250.0), (0, 0, 0, 1, 0, 0, 1, 0.5, 0.25), (0, 0, 0, 1, 0, 0, 1, 0, 0)),
    ("node above 3, not billed", (1, 4, 1, 0, 1, 1, 7, 9000.0, 9000.0), (1, 1, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 1, 0, 0)),
    ("flag outside 0/1", (2, 1, 2, 0, 0, 0, 0, 0.0, 0.0), (0, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 1, 0, 0, 0)),
]

TOTALS = {
    fn.STANDARD: (5, 4, 2, 3, 2, 1, 1, 5.5, 2.75),
    fn.AS_WRITTEN: (3, 3, 3, 3, 1, 1, 7, 2.0, 1.0),
}


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame([c[1] for c in CASES], INPUT)


@pytest.mark.parametrize("rules,column", [(fn.STANDARD, 2), (fn.AS_WRITTEN, 3)])
def test_each_case(spark, rules, column):
    for case in CASES:
        df = spark.createDataFrame([case[1]], INPUT)
        got = tuple(fn.funnel(df, [], rules).first())
        assert got == tuple(float(x) if i >= 7 else x for i, x in enumerate(case[column])), case[0]


@pytest.mark.parametrize("rules", [fn.STANDARD, fn.AS_WRITTEN])
def test_totals(cases, rules):
    assert tuple(fn.funnel(cases, [], rules).first()) == TOTALS[rules]


def test_as_written_text_line(cases):
    report = fn.funnel(cases.withColumn("adplatformproviderid", F.lit(100)), ["adplatformproviderid"], fn.AS_WRITTEN)
    line = funnel_lines(report, ["adplatformproviderid"]).first().line
    assert line == "100 , 3.0,3.0,3.0,3.0,1.0,2.0,1.0,1.0,7.0"


def test_text_line_forms(spark):
    report = spark.createDataFrame(
        [(None, "杭州市", 3, 0, 0, 0, 0, 1, 10_000_000, 0.25, 12345.678)],
        "provincename string, cityname string, raw_requests bigint, valid_requests bigint, ad_requests bigint, "
        "bids bigint, wins bigint, impressions bigint, clicks bigint, win_spend double, ad_payment double",
    )
    line = funnel_lines(report, ["provincename", "cityname"]).first().line
    assert line == "null , 杭州市 , 3.0,0.0,0.0,0.0,0.0,0.25,12345.678,1.0,1.0E7"


def test_nulls_never_match_under_standard(spark):
    df = spark.createDataFrame([(None,) * 9], INPUT)
    assert tuple(fn.funnel(df, [], fn.STANDARD).first()) == (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0)
    # As written, NULL numbers count as 0, so the row is a click.
    assert tuple(fn.funnel(df, [], fn.AS_WRITTEN).first()) == (0, 0, 0, 0, 0, 0, 1, 0.0, 0.0)


def test_nan_and_null_prices_add_nothing(spark):
    rows = [(1, 3, 1, 1, 1, 1, 7, float("nan"), None), (1, 3, 1, 1, 1, 1, 7, 1500.0, 500.0)]
    df = spark.createDataFrame(rows, INPUT)
    for rules in fn.RULE_SETS:
        got = fn.funnel(df, [], rules).first()
        assert (got.win_spend, got.ad_payment) == (1.5, 0.5)


def test_laws_on_stored_tables(spark, sf01):
    from bidlens.sources import tables

    events = tables.bid_log(spark, sf01)
    total = fn.funnel(events, []).first()
    for dim in ["provincename", "ispname", "networkmannername", "devicetype", "client", "adplatformproviderid"]:
        sums = fn.funnel(events, [dim]).agg(*[F.sum(m).alias(m) for m in fn.METRICS]).first()
        for m in fn.COUNT_METRICS:
            assert sums[m] == total[m], (dim, m)
        for m in fn.MONEY_METRICS:
            assert sums[m] == pytest.approx(total[m], rel=1e-12), (dim, m)
    by_region = fn.funnel(events, ["provincename", "cityname"]).collect()
    assert all(r.raw_requests >= r.valid_requests >= r.ad_requests for r in by_region)
    as_written = fn.funnel(events, ["provincename", "cityname"], fn.AS_WRITTEN)
    counts = events.groupBy("provincename", "cityname").count()
    joined = as_written.join(counts, ["provincename", "cityname"], "full_outer")
    assert joined.where(F.col("impressions") + F.col("clicks") != F.col("count")).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf01):
    from bidlens.sources import tables

    events = tables.bid_log(spark, sf01)
    a = sorted(fn.funnel(events, ["provincename", "cityname"]).collect(), key=str)
    b = sorted(fn.funnel(events.repartition(13, "sessionid"), ["provincename", "cityname"]).collect(), key=str)
    assert a == b
