"""JDBC reports reach the writer with the right table, properties and save mode.

No database is started: a stand-in writer records each call instead.
"""

from __future__ import annotations

import pytest

from bidlens.plans import report_jobs
from bidlens.sinks import jdbc

JOBS = [
    (report_jobs.region_count_jdbc, "rpt_pc_count", ["provincename", "cityname", "cts"]),
    (report_jobs.region_funnel_jdbc, "rpt_ll", ["provincename", "cityname"]),
    (report_jobs.carrier_funnel_jdbc, "equipment1", ["ispname"]),
    (report_jobs.network_funnel_jdbc, "equipment2", ["networkmannername"]),
    (report_jobs.device_type_funnel_jdbc, "equipment3", ["devicetype"]),
    (report_jobs.os_funnel_jdbc, "equipment4", ["client"]),
]


@pytest.fixture
def calls(monkeypatch):
    seen = []

    def record(df, url, table, properties=None, mode="append", max_connections=16):
        seen.append({"columns": df.columns, "url": url, "table": table, "props": properties, "mode": mode})

    monkeypatch.setattr(report_jobs, "write_jdbc", record)
    return seen


@pytest.mark.parametrize("job,table,leading", JOBS, ids=[t for _, t, _ in JOBS])
def test_explicit_target_appends_by_default(spark, sf001, calls, job, table, leading):
    # The URL and user are made up for the test.
    report = job(spark, sf001, url="jdbc:example://db/ads", properties={"user": "reporter"})
    (call,) = calls
    assert call["table"] == table and call["mode"] == "append"
    assert call["url"] == "jdbc:example://db/ads" and call["props"] == {"user": "reporter"}
    assert call["columns"][: len(leading)] == leading and report.columns == call["columns"]


def test_session_settings_and_mode(spark, sf001, calls):
    spark.conf.set(jdbc.JDBC_URL_CONF, "jdbc:example://db/ads")
    spark.conf.set(jdbc.JDBC_USER_CONF, "reporter")
    spark.conf.set(jdbc.JDBC_MODE_CONF, "overwrite")
    try:
        report_jobs.os_funnel_jdbc(spark, sf001)
        report_jobs.os_funnel_jdbc(spark, sf001, mode="append")
    finally:
        for key in (jdbc.JDBC_URL_CONF, jdbc.JDBC_USER_CONF, jdbc.JDBC_MODE_CONF):
            spark.conf.unset(key)
    assert [c["mode"] for c in calls] == ["overwrite", "append"]
    assert calls[0]["props"] == {"user": "reporter"}


def test_no_target_writes_nothing(spark, sf001, calls):
    with pytest.warns(UserWarning, match="not written"):
        report = report_jobs.region_count_jdbc(spark, sf001)
    assert calls == [] and report.columns == ["provincename", "cityname", "cts"]


def test_writer_passes_everything_to_spark(spark, monkeypatch):
    from pyspark.sql import DataFrameWriter

    seen = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, *args, **named: seen.append((args, named)))
    # The URL and user are made up for the test.
    jdbc.write_jdbc(spark.range(3), "jdbc:example://db/ads", "numbers", {"user": "reporter"}, "append")
    ((args, named),) = seen
    passed = [*args, *named.values()]
    assert "jdbc:example://db/ads" in passed and "numbers" in passed and "append" in passed
