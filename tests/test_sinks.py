"""Sinks write what the reports hold and never replace an existing output."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from bidlens.plans import dictionaries, profiles, report_jobs
from bidlens.sinks.files import write_parquet

from .conftest import duck


def test_region_count_json_is_one_file(spark, sf01, tmp_path):
    target = str(tmp_path / "counts")
    back = report_jobs.region_count_json(spark, sf01, target)
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(target, parts[0]), encoding="utf-8") as fh:
        records = [json.loads(line) for line in fh]
    assert sum(r["cts"] for r in records) == duck(sf01).execute("SELECT count(*) FROM bid_log").fetchall()[0][0]
    assert back.count() == len(records)


def java_double_text(x: float) -> str:
    """Double.toString: plain from 10^-3 up to 10^7, else d.dddE<n>; always a fractional digit."""
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        return repr(float(x))
    sign, digits, exponent = Decimal(repr(float(x))).as_tuple()
    text = "".join(map(str, digits)).rstrip("0") or "0"
    power = len(digits) + exponent - 1
    return f"{'-' if sign else ''}{text[0]}.{text[1:] or '0'}E{power}"


def test_channel_text_lines_match_rows(spark, sf01, tmp_path):
    from bidlens.operators import funnel as fn
    from bidlens.sources import tables

    lines = {r.line for r in report_jobs.channel_funnel_text(spark, sf01, str(tmp_path / "t")).collect()}
    rows = fn.funnel(tables.bid_log(spark, sf01), ["adplatformproviderid"], fn.AS_WRITTEN).collect()
    expected = set()
    for r in rows:
        key = "null" if r.adplatformproviderid is None else str(r.adplatformproviderid)
        values = ",".join(java_double_text(float(r[m])) for m in fn.TEXT_ORDER)
        expected.add(f"{key} , {values}")
    assert lines == expected


def test_profile_text_has_every_user_once(spark, sf01, tmp_path):
    lines = [r.line for r in profiles.user_profile_text(spark, sf01, str(tmp_path / "p")).collect()]
    users = [line.split(",", 1)[0] for line in lines]
    assert len(users) == len(set(users)) == profiles.user_profiles(spark, sf01).select("user_key").distinct().count()


def test_outputs_are_never_replaced(spark, tmp_path):
    target = str(tmp_path / "snap")
    write_parquet(spark.range(3), target)
    with pytest.raises(AnalysisException):
        write_parquet(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


def test_publish_writes_new_snapshot_each_time(spark, sf01):
    first = dictionaries.publish_app_dictionary(spark, sf01)
    second = dictionaries.publish_app_dictionary(spark, sf01)
    assert sorted(first.collect()) == sorted(second.collect())
    paths = {f for df in (first, second) for f in df.inputFiles()}
    assert len({os.path.dirname(p) for p in paths}) == 2
