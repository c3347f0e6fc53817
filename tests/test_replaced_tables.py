"""Queries see the tables as they are when they run, and keep nothing cached."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bidlens.plans import audience, dictionaries, profiles, report_jobs, reports
from bidlens.sources import tables


def _write(folder, name, columns):
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")


def _events(folder, sf001, **values):
    """A bid log of copies of one stored event with the given columns replaced."""
    source = pq.read_table(f"{sf001}/bid_log.parquet")
    row = source.slice(0, 1).to_pylist()[0]
    size = len(next(iter(values.values())))
    rows = [row | {k: v[i] for k, v in values.items()} for i in range(size)]
    pq.write_table(pa.Table.from_pylist(rows, schema=source.schema), f"{folder}/bid_log.parquet")


def _side_inputs(folder, name, word):
    _write(folder, "app_dict_lines", {"line_no": pa.array([1], pa.int64()), "value": [f"1\t{name}\tx\ty\tapp1\tz\t5"]})
    _write(folder, "stop_words", {"word": [word]})


def test_replaced_side_inputs_and_events(spark, sf001, tmp_path):
    folder = str(tmp_path)
    _events(folder, sf001, appid=["app1"], appname=[""], keywords=["first|second"])
    _side_inputs(folder, "Old", "first")
    assert dictionaries.join_app_name(spark, folder).first().app_name == "Old"
    assert [r.word for r in profiles.keyword_words(spark, folder).collect()] == ["second"]
    assert tuple(audience.bid_log_repeat_summary(spark, folder).first()) == (1, 1, 0)
    _side_inputs(folder, "New", "second")
    _events(folder, sf001, appid=["app1", "app1", "app2"], appname=[""] * 3, keywords=["first|second"] * 3)
    assert {r.app_name for r in dictionaries.join_app_name(spark, folder).collect()} == {"New", "unknow"}
    assert {r.word for r in profiles.keyword_words(spark, folder).collect()} == {"first"}
    assert tuple(audience.bid_log_repeat_summary(spark, folder).first()) == (3, 2, 1)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("report", [reports.funnel_by_region, reports.funnel_by_region_as_written], ids=lambda r: r.__name__)
def test_oversized_prices_count(spark, sf001, tmp_path, report):
    won = {"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 7, "provincename": "p"}
    prices = {"a": [1e23, 1000.0, None], "b": [float("inf"), 1.0, float("nan")], "c": [2000.0, None, float("nan")]}
    size = sum(map(len, prices.values()))
    columns = {k: [v] * size for k, v in won.items()}
    columns |= {"cityname": [c for c, p in prices.items() for _ in p], "winprice": [x for p in prices.values() for x in p]}
    _events(str(tmp_path), sf001, **columns)
    got = {r.cityname: r.win_spend for r in report(spark, str(tmp_path)).collect()}
    assert got == {"a": (1e23 + 1000) / 1000, "b": float("inf"), "c": 2.0}


def test_text_reports_keep_line_breaks_in_one_row(spark, sf001, tmp_path):
    _events(str(tmp_path), sf001, cityname=["A\nB", "A\rB", "A"], imei=["1\n2", "1\r2", "3"], appname=["x\ny", "x\ry", "x"])
    _side_inputs(str(tmp_path), "Name", "word")
    _write(str(tmp_path), "app_store", {"appid": ["app9"], "app_name": ["n"], "updated_at": pa.array([0], pa.timestamp("us"))})
    assert tables.app_store(spark, str(tmp_path)).count() == 1
    assert report_jobs.region_funnel_text(spark, str(tmp_path)).count() == 3
    assert profiles.user_profile_text(spark, str(tmp_path)).count() == 3
