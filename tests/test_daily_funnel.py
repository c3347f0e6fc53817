"""The stored daily funnel: equal to one pass, other days untouched, failed loads repeatable."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bidlens.functions.dates import request_day
from bidlens.operators import funnel
from bidlens.sinks import daily_funnel
from bidlens.sources import tables

from .conftest import as_bag


def _files(store: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{store}/funnel") for f in names if f.endswith(".parquet")}


def _days(files) -> set[str]:
    return {part.split("=", 1)[1] for f in files for part in f.split("/") if part.startswith("day=")}


@pytest.fixture
def log(spark, sf001):
    return tables.bid_log(spark, sf001)


def _at_once(log):
    return as_bag(funnel.funnel(log, [request_day("requestdate").alias("day"), "provincename", "cityname"]).collect())


def test_loads_add_up_and_leave_other_days_alone(spark, log, tmp_path):
    store, day = str(tmp_path), request_day("requestdate")
    first = F.coalesce(day <= "2026-11-04", F.lit(True)) & (F.crc32(F.col("sessionid").cast("binary")) % 3 > 0)
    daily_funnel.add_load(log.where(first), store, "a")
    before = _files(store)
    late = ~first & (day == "2026-11-03")
    daily_funnel.add_load(log.where(late), store, "b")
    after = _files(store)
    assert {f: t for f, t in after.items() if f in before} == before
    assert _days(after.keys() - before.keys()) == {"2026-11-03"}
    daily_funnel.add_load(log.where(~first & ~F.coalesce(late, F.lit(False))), store, "c")
    assert as_bag(daily_funnel.stored_funnel(spark, store).collect()) == _at_once(log)
    daily_funnel.add_load(log.where(late), store, "b")  # loaded before: counts once
    assert as_bag(daily_funnel.stored_funnel(spark, store).collect()) == _at_once(log)


@pytest.mark.parametrize("failing_write", [1, 2])
def test_a_failed_load_can_be_repeated(spark, log, tmp_path, monkeypatch, failing_write):
    store, write, calls = str(tmp_path), daily_funnel._write, []
    even = F.crc32(F.col("sessionid").cast("binary")) % 2 == 0
    daily_funnel.add_load(log.where(even), store, "even")
    earlier = as_bag(daily_funnel.stored_funnel(spark, store).collect())

    def fail(rows, folder):
        calls.append(folder)
        if len(calls) == failing_write:
            raise OSError("the load stops here")
        return write(rows, folder)

    monkeypatch.setattr(daily_funnel, "_write", fail)
    with pytest.raises(OSError):
        daily_funnel.add_load(log.where(~even), store, "odd")
    assert as_bag(daily_funnel.stored_funnel(spark, store).collect()) == earlier
    monkeypatch.setattr(daily_funnel, "_write", write)
    daily_funnel.add_load(log.where(~even), store, "odd")
    assert as_bag(daily_funnel.stored_funnel(spark, store).collect()) == _at_once(log)


def test_nothing_stored_and_an_empty_load(spark, log, tmp_path):
    assert daily_funnel.stored_funnel(spark, str(tmp_path)).count() == 0
    daily_funnel.add_load(log.where("false"), str(tmp_path), "none")
    assert daily_funnel.stored_funnel(spark, str(tmp_path)).count() == 0
