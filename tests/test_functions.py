"""Java-compatible string and number expressions."""

from __future__ import annotations

import math

import pytest

from bidlens.functions.dates import is_valid_request_time, request_day, request_hour
from bidlens.functions.text import lenient_double, lenient_int, not_blank, utf16_length

# Field text -> (parsed as int, parsed as double), as the JVM number parsers read them.
NUMBER_CASES = [
    ("+7", 7, 7.0),
    ("007", 7, 7.0),
    ("", 0, 0.0),
    ("abc", 0, 0.0),
    (" 7", 0, 7.0),
    ("1.5", 0, 1.5),
    ("1e3", 0, 1000.0),
    ("2147483648", 0, 2147483648.0),
    ("1.5f", 0, 1.5),
    ("NaN", 0, float("nan")),
    ("nan", 0, 0.0),
    ("inf", 0, 0.0),
    ("-0", 0, -0.0),
    ("NULL", 0, 0.0),
    ("-Infinity", 0, float("-inf")),
    (".5", 0, 0.5),
    ("-12", -12, -12.0),
]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBER_CASES], "s string")
    rows = df.select("s", lenient_int("s").alias("i"), lenient_double("s").alias("d")).collect()
    got = {r.s: (r.i, r.d) for r in rows}
    for text, as_int, as_double in NUMBER_CASES:
        i, d = got[text]
        assert i == as_int, text
        if math.isnan(as_double):
            assert math.isnan(d), text
        else:
            assert d == as_double and math.copysign(1, d) == math.copysign(1, as_double), text


@pytest.mark.parametrize(
    "text,expected",
    [
        (None, False),
        ("", False),
        (" ", False),
        ("\t", False),
        ("\u3000", False),
        (" \u3000\t", False),
        ("\u00a0", True),  # Java does not count the no-break space as white space
        ("a", True),
        (" a ", True),
    ],
)
def test_not_blank(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(not_blank("s")).first()[0] is expected


def test_utf16_length(spark):
    df = spark.createDataFrame([("abc",), ("言情剧",), ("a😀b",), ("",)], "s string")
    got = [r[0] for r in df.select(utf16_length("s")).collect()]
    assert got == [3, 3, 4, 0]


def test_request_time_buckets(spark):
    cases = [
        ("2026-11-05 12:34:56", "2026-11-05 12:00:00", "2026-11-05"),
        ("2024-02-29 23:59:59", "2024-02-29 23:00:00", "2024-02-29"),
        ("2026-02-30 10:00:00", None, None),
        ("2026/11/05 12:00:00", None, None),
        ("2026-11-5 12:00:00", None, None),
        ("2026-11-05 24:00:00", None, None),
        (" 2026-11-05 12:00:00", None, None),
        ("", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "r string")
    rows = df.select(
        "r", is_valid_request_time("r").alias("ok"), request_hour("r").alias("h"), request_day("r").alias("d")
    ).collect()
    got = {r.r: (r.ok, r.h, r.d) for r in rows}
    for text, hour, day in cases:
        assert got[text] == (hour is not None, hour, day), text


def test_request_time_ignores_session_time_zone(spark):
    # 02:30 on this day does not exist on Los Angeles clocks; as request text it is valid.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:00",)], "r string")
        assert df.select(request_hour("r")).first()[0] == "2026-03-08 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
