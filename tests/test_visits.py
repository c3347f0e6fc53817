"""Visits over a stream: joined with late rows, the same after stops and repeats, and closed ones no longer carried along."""

from __future__ import annotations

import os

import pytest

from bidlens.sources import tables
from bidlens.streaming import visits

from .conftest import as_bag, duck
from .made_up import events, shown
from .test_streaming import _split_source


def _add(spark, folder, rows):
    events(spark, rows).coalesce(1).write.mode("append").parquet(str(folder))


def _visits(df):
    return {(r["user_key"][3:], r["visit_start"][11:], r["visit_end"][11:], r["events"]) for r in df.collect()}


def test_late_rows_extend_join_and_add_visits(spark, tmp_path):
    source, checkpoint, output = tmp_path / "in", str(tmp_path / "ckpt"), str(tmp_path / "out")
    run = lambda: _visits(visits.user_visits_stream(spark, str(source), checkpoint, output))
    _add(spark, source, [shown("a", "10:00:00", 1), shown("a", "10:29:59", 1), shown("a", "10:59:59", 1), shown("b", "10:00:00", 1), shown("", "10:00:00", 1)])
    assert run() == {("a", "10:00:00", "10:29:59", 2), ("a", "10:59:59", "10:59:59", 1), ("b", "10:00:00", "10:00:00", 1)}
    assert _carried(spark, output) == {"a"}  # the visits that ended half an hour ago are closed
    _add(spark, source, [shown("c", "20:00:00", 1)])
    run()
    assert _carried(spark, output) == {"c"}
    # Late rows: one joins the two closed visits of a, one comes before b's, one is a visit of its own.
    _add(spark, source, [shown("a", "10:45:00", 1), shown("b", "09:40:00", 1), shown("b", "06:00:00", 1)])
    want = {("a", "10:00:00", "10:59:59", 4), ("b", "09:40:00", "10:00:00", 2), ("b", "06:00:00", "06:00:00", 1), ("c", "20:00:00", "20:00:00", 1)}
    assert run() == want
    assert run() == want


def _carried(spark, output):
    runs = visits._runs(spark, output)
    return {r["user_key"][3:] for r in visits._read(spark, [runs[max(runs)]], output).where("NOT closed").collect()}


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_many_batches_and_a_restart_equal_one_pass(spark, sf001, tmp_path, files_per_batch):
    source, staging = tmp_path / "in", tmp_path / "staging"
    source.mkdir()
    staging.mkdir()
    files = _split_source(sf001, str(staging), 4)
    checkpoint, output = str(tmp_path / "ckpt"), str(tmp_path / "out")
    for part in (files[:2], files[2:]):
        for f in part:
            os.link(f, source / os.path.basename(f))
        got = visits.user_visits_stream(spark, str(source), checkpoint, output, files_per_batch)
    assert as_bag(got.collect()) == as_bag(duck(sf001).execute(visits.STREAM_USER_VISITS_SQL).fetchall())


def test_a_batch_that_failed_after_its_write_counts_once(spark, sf001, tmp_path, monkeypatch):
    source = tables.table_path(sf001, tables.BID_LOG)
    checkpoint, output = str(tmp_path / "ckpt"), str(tmp_path / "out")
    write = visits._writer

    def failing(folder):
        def write_and_fail(rows, batch):
            write(folder)(rows, batch)
            raise OSError("the session ends here")

        return write_and_fail

    monkeypatch.setattr(visits, "_writer", failing)
    with pytest.raises(Exception, match="the session ends here"):
        visits.user_visits_stream(spark, source, checkpoint, output)
    monkeypatch.setattr(visits, "_writer", write)
    got = visits.user_visits_stream(spark, source, checkpoint, output)
    assert as_bag(got.collect()) == as_bag(duck(sf001).execute(visits.STREAM_USER_VISITS_SQL).fetchall())
