"""Jobs whose result SQL cannot state, checked by brute force or exact round trips."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from bidlens.operators import funnel as fn
from bidlens.plans import ingest, profiles, report_jobs, reports
from bidlens.schema import EVENT_COLUMNS
from bidlens.sources import tables

from .conftest import as_bag, duck
from .test_linking import brute_force_persons
from .test_sinks import java_double_text


def _java_int(text: str) -> int:
    if re.fullmatch(r"[+-]?[0-9]+", text):
        value = int(text)
        if -(2**31) <= value < 2**31:
            return value
    return 0


def _java_double(text: str) -> float:
    s = text.strip("".join(chr(c) for c in range(0x21)))
    if re.fullmatch(r"[+-]?NaN", s):
        return float("nan")
    if re.fullmatch(r"\+?Infinity", s):
        return float("inf")
    if s == "-Infinity":
        return float("-inf")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?", s):
        return float(s.rstrip("fFdD"))
    return 0.0


def _brute_force_ingest(path: str) -> Counter:
    rows = []
    for line in pq.read_table(path, columns=["value"]).column("value").to_pylist():
        fields = line.split(",")
        if len(fields) < len(EVENT_COLUMNS):
            continue
        row = []
        for text, (_, kind) in zip(fields, EVENT_COLUMNS):
            row.append(_java_int(text) if kind == "int" else _java_double(text) if kind == "double" else text)
        rows.append(tuple(row))
    return as_bag(rows)


def test_ingest_matches_brute_force_parse(spark, sf01, tmp_path):
    got = ingest.ingest_raw_log(spark, sf01, str(tmp_path / "events"))
    assert got.schema.names == [name for name, _ in EVENT_COLUMNS]
    assert as_bag(got.collect()) == _brute_force_ingest(tables.table_path(sf01, tables.LOG_LINES))


def _expected_lines(rows, keys) -> set[str]:
    out = set()
    for r in rows:
        key = " , ".join("null" if r[k] is None else str(r[k]) for k in keys)
        out.add(key + " , " + ",".join(java_double_text(float(r[m])) for m in fn.TEXT_ORDER))
    return out


@pytest.mark.parametrize(
    "text_job,row_job,keys",
    [
        (report_jobs.region_funnel_text, reports.funnel_by_region_as_written, ["provincename", "cityname"]),
        (report_jobs.channel_funnel_text, reports.funnel_by_channel_as_written, ["adplatformproviderid"]),
        (report_jobs.app_funnel_text, reports.funnel_by_app_as_written, ["app_name"]),
        (report_jobs.app_funnel_stored_text, reports.funnel_by_app_stored_as_written, ["app_name"]),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
def test_text_reports_equal_their_rows(spark, odd, text_job, row_job, keys):
    lines = [r.line for r in text_job(spark, odd).collect()]
    assert len(lines) == len(set(lines))
    assert set(lines) == _expected_lines(row_job(spark, odd).collect(), keys)


def test_profile_text_round_trip(spark, odd):
    lines = [r.line for r in profiles.user_profile_text(spark, odd).collect()]
    parsed = {}
    for line in lines:
        user, *rest = line.split(",")
        # No commas occur inside these tags, so the pairs split back exactly.
        pairs = list(zip(rest[0::2], rest[1::2]))
        assert [t for t, _ in pairs] == sorted(t for t, _ in pairs)
        parsed[user] = {t: int(w) for t, w in pairs}
    expected = defaultdict(dict)
    for r in profiles.user_profiles(spark, odd).collect():
        expected[r.user_key][r.tag] = r.weight
    if any("," in t for d in expected.values() for t in d):
        pytest.skip("tags with commas cannot be split back")
    assert parsed == dict(expected)


def test_nested_profiles_round_trip(spark, odd):
    nested = {r.user_key: dict(r.tags) for r in profiles.user_profile_nested(spark, odd).collect()}
    expected = defaultdict(dict)
    for r in profiles.user_profiles(spark, odd).collect():
        expected[r.user_key][r.tag] = r.weight
    assert nested == dict(expected)


def test_linked_profiles_match_brute_force(spark, sf01):
    persons = brute_force_persons(tables.table_path(sf01, tables.BID_LOG))
    expected = Counter()
    for r in profiles.user_profiles(spark, sf01).collect():
        expected[(persons.get(r.user_key, r.user_key), r.tag)] += r.weight
    got = {(r.person_key, r.tag): r.weight for r in profiles.linked_user_profiles(spark, sf01).collect()}
    assert got == dict(expected)


def test_log_sql_matches_duckdb(spark, sf01):
    df = reports.log_sql_query(spark, sf01)
    con = duck(sf01)
    con.execute("CREATE VIEW log AS SELECT * FROM bid_log")
    want = as_bag(con.execute(reports.DEFAULT_LOG_SQL).fetchall())
    assert as_bag(df.collect()) == want


def test_nan_money_in_flags(spark, odd):
    rows = reports.bid_outcome_flags(spark, odd).collect()
    assert all(not math.isnan(r.win_spend) and not math.isnan(r.ad_payment) for r in rows)


def test_repeat_summary_counts_exactly_with_fingerprint_clashes(spark):
    from bidlens.plans.audience import repeat_summary

    nan = float("nan")
    rows = [
        ("a", None, 1.0),
        (None, "a", 1.0),  # hashes like the row above when NULLs are skipped, yet differs
        ("a", None, 1.0),
        ("b", "c", nan),
        ("b", "c", nan),
        ("b", "c", 0.0),
        ("b", "c", -0.0),
        (None, None, None),
        (None, None, None),
        ("d", "e", 2.5),
    ]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    got = repeat_summary(df).first()
    # Distinct: (a,NULL,1), (NULL,a,1), (b,c,NaN), (b,c,0.0), (NULL,NULL,NULL), (d,e,2.5).
    assert tuple(got) == (10, 6, 4)
