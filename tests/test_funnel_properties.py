"""Random event rows: both funnel rule sets equal a plain-Python reading of their rules."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bidlens.operators import funnel as fn

from .test_funnel import INPUT

codes = st.one_of(st.none(), st.integers(min_value=-1, max_value=4))
prices = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 0.01, 1.5, 2000.0, 123456.78, 4.6e9]))
rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), codes, codes, codes, codes, codes, codes, codes, prices, prices),
    min_size=0,
    max_size=30,
)


def _is(v, x):
    return v is not None and v == x


def _z(v):
    return 0 if v is None else v


def _python_funnel(data, rules):
    out = defaultdict(lambda: [0] * 7 + [Decimal(0), Decimal(0)])
    for key, mode, node, eff, billing, bid, win, order, wp, ap in data:
        m = out[key]
        if rules == fn.STANDARD:
            paid = _is(eff, 1) and _is(billing, 1)
            won = paid and _is(win, 1)
            flags = [
                _is(mode, 1) and node is not None and node >= 1,
                _is(mode, 1) and node is not None and node >= 2,
                _is(mode, 1) and _is(node, 3),
                paid and _is(bid, 1),
                won and order is not None and order != 0,
                _is(mode, 2) and _is(eff, 1),
                _is(mode, 3) and _is(eff, 1),
            ]
            money = won
        else:
            e, n = _z(eff), _z(node)
            b = e == 1 and _z(billing) == 1 and _z(bid) == 1
            w = b and _z(win) == 1 and _z(order) != 0
            imp = e == 2 and n == 1
            flags = [e == 1 and n in (2, 3), e == 1 and n in (2, 3), e == 1 and n in (1, 3), b, w, imp, not imp]
            money = w
        for i, f in enumerate(flags):
            m[i] += int(bool(f))
        if money:
            for i, p in ((7, wp), (8, ap)):
                if p is not None and not math.isnan(p):
                    m[i] += Decimal(repr(p)).quantize(Decimal("0.000001"))
    return {k: tuple(v[:7]) + (float(v[7]) / 1000, float(v[8]) / 1000) for k, v in out.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_funnel_equals_python(spark, data):
    schema = "k string, " + INPUT
    df = spark.createDataFrame(data, schema)
    for rules in fn.RULE_SETS:
        got = {r.k: tuple(r)[1:] for r in fn.funnel(df, ["k"], rules).collect()}
        assert got == _python_funnel(data, rules), rules
