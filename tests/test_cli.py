"""The command-line runner writes each job's output where it is told to."""

from __future__ import annotations

import pytest

from bidlens.__main__ import parse, run
from bidlens.plans import report_jobs


def test_text_job_writes_lines(spark, sf01, tmp_path):
    out = str(tmp_path / "region")
    run(spark, parse(["region-funnel-text", "--tables", sf01, "--out", out]))
    written = {r.value for r in spark.read.text(out).collect()}
    expected = {r.line for r in report_jobs.region_funnel_text(spark, sf01, str(tmp_path / "again")).collect()}
    assert written == expected


def test_ingest_job_with_quarantine(spark, tmp_path):
    # Two made-up raw lines: one empty event and one deliberately cut short.
    raw = tmp_path / "raw.log"
    raw.write_text("," * 84 + "\nshort,line\n", encoding="utf-8")
    out, rejected = str(tmp_path / "events"), str(tmp_path / "rejected")
    run(spark, parse(["ingest", "--raw", str(raw), "--out", out, "--rejected-out", rejected]))
    assert spark.read.parquet(out).count() == 1
    assert [r.field_count for r in spark.read.parquet(rejected).collect()] == [2]


def test_profile_job_from_text_side_inputs(spark, sf01, tmp_path):
    words = tmp_path / "stop.txt"
    words.write_text("the\nnew\n", encoding="utf-8")
    out = str(tmp_path / "profiles")
    run(spark, parse(["user-profiles", "--tables", sf01, "--stop-words-text", str(words), "--out", out]))
    assert spark.read.parquet(out).where("tag = 'Kthe'").count() == 0


def test_argument_checks():
    with pytest.raises(SystemExit):
        parse(["region-funnel-jdbc", "--tables", "/x"])
    with pytest.raises(SystemExit):
        parse(["ingest", "--out", "/x"])


def test_sql_job_over_log_view(spark, sf01, tmp_path):
    out = str(tmp_path / "sql")
    query = "SELECT client, count(*) AS events FROM log GROUP BY client"
    run(spark, parse(["sql", "--tables", sf01, "--query", query, "--format", "json", "--out", out]))
    got = {(r.client, r.events) for r in spark.read.schema("client int, events long").json(out).collect()}
    want = {(r.client, r["count"]) for r in spark.read.parquet(f"{sf01}/bid_log.parquet").groupBy("client").count().collect()}
    assert got == want


FILE_JOBS = [
    "region-count-json",
    "region-funnel-text",
    "channel-funnel-text",
    "app-funnel-text",
    "app-funnel-stored-text",
    "publish-app-dictionary",
    "user-profile-text",
    "user-profiles",
]


@pytest.mark.parametrize("job", FILE_JOBS)
def test_every_file_job_writes_output(spark, sf001, tmp_path, job):
    out = str(tmp_path / "out")
    run(spark, parse([job, "--tables", sf001, "--out", out]))
    if job in ("region-count-json",):
        assert spark.read.json(out).count() > 0
    elif job in ("publish-app-dictionary", "user-profiles"):
        assert spark.read.parquet(out).count() > 0
    else:
        assert spark.read.text(out).count() > 0


@pytest.mark.parametrize(
    "job,table",
    [
        ("region-count-jdbc", "rpt_pc_count"),
        ("region-funnel-jdbc", "rpt_ll"),
        ("carrier-funnel-jdbc", "equipment1"),
        ("network-funnel-jdbc", "equipment2"),
        ("device-type-funnel-jdbc", "equipment3"),
        ("os-funnel-jdbc", "equipment4"),
    ],
)
def test_every_jdbc_job_targets_its_table(spark, sf001, monkeypatch, job, table):
    import bidlens.__main__ as cli

    seen = []
    monkeypatch.setattr(cli, "write_jdbc", lambda df, url, tbl, props, mode: seen.append((url, tbl, props, mode)))
    monkeypatch.setenv("BIDLENS_TEST_PASSWORD", "not-a-real-password")  # made up for the test
    run(
        spark,
        parse([job, "--tables", sf001, "--jdbc-url", "jdbc:example://db/ads", "--jdbc-user", "reporter",
               "--jdbc-password-env", "BIDLENS_TEST_PASSWORD"]),
    )
    assert seen == [("jdbc:example://db/ads", table, {"user": "reporter", "password": "not-a-real-password"}, "append")]


def test_funnel_job_by_any_keys(spark, sf01, tmp_path):
    from bidlens.operators import funnel as fn
    from bidlens.sources import tables

    out = str(tmp_path / "funnel")
    run(spark, parse(["funnel", "--tables", sf01, "--keys", "client,devicetype", "--rules", "as_written", "--out", out]))
    got = {tuple(r) for r in spark.read.parquet(out).collect()}
    want = {tuple(r) for r in fn.funnel(tables.bid_log(spark, sf01), ["client", "devicetype"], fn.AS_WRITTEN).collect()}
    assert got == want
    text_out = str(tmp_path / "text")
    run(spark, parse(["funnel", "--tables", sf01, "--keys", "client", "--format", "text", "--out", text_out]))
    assert spark.read.text(text_out).count() == len({r[0] for r in want})
