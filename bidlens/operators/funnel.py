"""The ad funnel: nine request, bid, win, impression, click and spend metrics.

Two rule sets exist for the same nine metrics:

* ``standard`` - the SQL definition. A flag is true only when it equals 1 and NULL
  never matches. Requests are staged by ``requestmode`` and ``processnode``;
  impressions and clicks need ``requestmode`` 2 or 3 on an effective row.
* ``as_written`` - what the row-by-row text reports compute. NULL numbers count as 0,
  the request stage reads ``iseffective`` where the mode belongs, wins and spend also
  need ``isbid``, and every row that is not an impression counts as a click.

Each metric is a predicate plus, for the two money metrics, a price. A report is one
``groupBy(...).agg(...)`` whose aggregates are conditional counts and sums, so it is a
single scan with partial aggregation before one shuffle on the report key.

Money is summed exactly: each price goes through ``DECIMAL(28,6)`` (NULL, NaN and
infinite prices become NULL and add nothing), the exact total is turned into a double
and divided by 1000. The result does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import number_or_zero

STANDARD = "standard"
AS_WRITTEN = "as_written"
RULE_SETS = (STANDARD, AS_WRITTEN)

# Metric names in result-column order.
METRICS = [
    "raw_requests",
    "valid_requests",
    "ad_requests",
    "bids",
    "wins",
    "impressions",
    "clicks",
    "win_spend",
    "ad_payment",
]
COUNT_METRICS = METRICS[:7]
MONEY_METRICS = METRICS[7:]

# Order of the nine values on a text report line: money comes before impressions.
TEXT_ORDER = [
    "raw_requests",
    "valid_requests",
    "ad_requests",
    "bids",
    "wins",
    "win_spend",
    "ad_payment",
    "impressions",
    "clicks",
]

# Columns any funnel reads.
FUNNEL_INPUTS = [
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "winprice",
    "adpayment",
]

MONEY_TYPE = "decimal(28,6)"


@dataclass(frozen=True)
class FunnelPredicates:
    """Boolean predicates of one rule set; ``win_money`` gates both money sums."""

    raw_request: Column
    valid_request: Column
    ad_request: Column
    bid: Column
    win: Column
    impression: Column
    click: Column
    win_money: Column


def _check(rules: str) -> None:
    if rules not in RULE_SETS:
        raise ValueError(f"rules must be one of {RULE_SETS}, got {rules!r}")


def predicates(rules: str = STANDARD) -> FunnelPredicates:
    """Never-NULL boolean predicates of the given rule set over the event columns."""
    _check(rules)
    if rules == STANDARD:
        mode, node = F.col("requestmode"), F.col("processnode")
        eff, billing = F.col("iseffective") == 1, F.col("isbilling") == 1
        paid = eff & billing
        won = paid & (F.col("iswin") == 1)
        preds = [
            (mode == 1) & (node >= 1),
            (mode == 1) & (node >= 2),
            (mode == 1) & (node == 3),
            paid & (F.col("isbid") == 1),
            won & (F.col("adorderid") != 0),
            (mode == 2) & eff,
            (mode == 3) & eff,
            won,
        ]
    else:
        node = number_or_zero("processnode")
        eff_code = number_or_zero("iseffective")
        eff = eff_code == 1
        bid = eff & (number_or_zero("isbilling") == 1) & (number_or_zero("isbid") == 1)
        win = bid & (number_or_zero("iswin") == 1) & (number_or_zero("adorderid") != 0)
        impression = (eff_code == 2) & (node == 1)
        preds = [
            eff & node.isin(2, 3),
            eff & node.isin(2, 3),
            eff & node.isin(1, 3),
            bid,
            win,
            impression,
            ~impression,
            win,
        ]
    return FunnelPredicates(*[F.coalesce(p, F.lit(False)) for p in preds])


def exact_price(c: str) -> Column:
    """A price as an exact decimal; NULL, NaN, infinite or oversized prices give NULL."""
    return F.col(c).try_cast(MONEY_TYPE)


def money_total(counts: Column, price: str) -> Column:
    """The total of ``price`` over rows where ``counts`` holds, divided by 1000; 0.0 if none.

    Prices are summed as exact decimals. Those that do not fit one, infinite or from 10^22 on, are summed
    as doubles beside them. NULL and NaN add nothing.
    """
    exact = exact_price(price)
    oversized = F.when(exact.isNull() & ~F.isnan(price), F.col(price))
    totals = [F.coalesce(F.sum(F.when(counts, c)).cast("double"), F.lit(0.0)) for c in (exact, oversized)]
    return (totals[0] + totals[1]) / 1000


def funnel_aggregates(rules: str = STANDARD) -> list[Column]:
    """The nine metric aggregates, named and typed as the reports publish them."""
    p = predicates(rules)
    counts = [
        F.count_if(p.raw_request).alias("raw_requests"),
        F.count_if(p.valid_request).alias("valid_requests"),
        F.count_if(p.ad_request).alias("ad_requests"),
        F.count_if(p.bid).alias("bids"),
        F.count_if(p.win).alias("wins"),
        F.count_if(p.impression).alias("impressions"),
        F.count_if(p.click).alias("clicks"),
    ]
    money = [
        money_total(p.win_money, price).alias(name)
        for name, price in (("win_spend", "winprice"), ("ad_payment", "adpayment"))
    ]
    return counts + money


def funnel(events: DataFrame, keys: Sequence[str | Column], rules: str = STANDARD) -> DataFrame:
    """Nine-metric funnel per distinct key; NULL and '' keys are groups like any other.

    No filter is applied, so every key present in the input appears once, even when all
    of its metrics are 0. Repeated rows count each time.
    """
    keys = list(keys)
    if not keys:
        return events.agg(*funnel_aggregates(rules))
    return events.groupBy(*keys).agg(*funnel_aggregates(rules))


def request_stage_flags(events: DataFrame, rules: str = STANDARD) -> DataFrame:
    """Per event: raw_request, valid_request and ad_request as 0/1 ints."""
    p = predicates(rules)
    return events.select(
        "sessionid",
        p.raw_request.cast("int").alias("raw_request"),
        p.valid_request.cast("int").alias("valid_request"),
        p.ad_request.cast("int").alias("ad_request"),
    )


def _scaled_price(gate: Column, price: str) -> Column:
    value = F.col(price)
    usable = gate & value.isNotNull() & ~F.isnan(value)
    return F.when(usable, value / 1000).otherwise(F.lit(0.0))


def bid_outcome_flags(events: DataFrame, rules: str = STANDARD) -> DataFrame:
    """Per event: bid and win as 0/1 ints and the win price and payment divided by 1000."""
    p = predicates(rules)
    return events.select(
        "sessionid",
        p.bid.cast("int").alias("bid"),
        p.win.cast("int").alias("win"),
        _scaled_price(p.win_money, "winprice").alias("win_spend"),
        _scaled_price(p.win_money, "adpayment").alias("ad_payment"),
    )


def impression_click_flags(events: DataFrame, rules: str = STANDARD) -> DataFrame:
    """Per event: impression and click as 0/1 ints."""
    p = predicates(rules)
    return events.select(
        "sessionid",
        p.impression.cast("int").alias("impression"),
        p.click.cast("int").alias("click"),
    )


MONEY_PARTS = {"win_spend": "winprice", "ad_payment": "adpayment"}


def funnel_parts(events: DataFrame, keys: Sequence[str | Column], rules: str = STANDARD) -> DataFrame:
    """The funnel of some of the events in a form that adds up exactly with the parts of others.

    Money stays an exact decimal, in ``win_spend_exact``, beside the sum of the prices that don't fit one, in ``win_spend_oversized``.
    """
    counts_money = predicates(rules).win_money
    money = []
    for name, price in MONEY_PARTS.items():
        exact = exact_price(price)
        oversized = F.when(exact.isNull() & ~F.isnan(price), F.col(price))
        money += [F.sum(F.when(counts_money, exact)).alias(f"{name}_exact"), F.sum(F.when(counts_money, oversized)).alias(f"{name}_oversized")]
    return events.groupBy(*keys).agg(*funnel_aggregates(rules)[: len(COUNT_METRICS)], *money)


def funnel_of_parts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The funnel over all events behind ``parts``, equal to one computed from the events at once."""
    counts = [F.sum(name).alias(name) for name in COUNT_METRICS]
    total = lambda column: F.coalesce(F.sum(column).cast("double"), F.lit(0.0))
    money = [((total(f"{name}_exact") + total(f"{name}_oversized")) / 1000).alias(name) for name in MONEY_PARTS]
    return parts.groupBy(*keys).agg(*counts, *money)
