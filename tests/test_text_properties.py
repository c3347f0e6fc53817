"""Random strings: the blank test and UTF-16 length agree with the JVM's definitions."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bidlens.functions.text import not_blank, utf16_length

# Characters the JVM treats as white space next to ones it does not (no-break spaces).
ALPHABET = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u00a0\u1680\u2000\u2007\u200a\u2028\u2029\u202f\u205f\u3000a言\U0001f600"


def java_is_whitespace(ch: str) -> bool:
    if ch in "\u00a0\u2007\u202f":
        return False
    return ch in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f" or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=6)), min_size=1, max_size=40))
def test_blank_and_length_match_jvm_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", not_blank("s").alias("nb"), utf16_length("s").alias("n")).collect()
    for r in rows:
        if r.s is None:
            assert r.nb is False and r.n is None
            continue
        assert r.nb == any(not java_is_whitespace(ch) for ch in r.s), repr(r.s)
        assert r.n == len(r.s.encode("utf-16-le")) // 2, repr(r.s)
