"""Streaming jobs equal their batch versions, across stops and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from bidlens.functions.dates import request_hour
from bidlens.operators import funnel as fn
from bidlens.operators import profiles, tags
from bidlens.sources import side_inputs, tables
from bidlens.streaming import jobs, updates

from .conftest import as_bag


def _split_source(sf_dir: str, folder: str, parts: int) -> list[str]:
    """Copy bid_log into ``parts`` files, in reverse row order, as a stream would deliver it."""
    table = pq.read_table(tables.table_path(sf_dir, tables.BID_LOG))
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path)
    return paths


def test_region_funnel_survives_restart(spark, sf01, tmp_path):
    source = tmp_path / "incoming"
    staging = tmp_path / "staging"
    source.mkdir()
    staging.mkdir()
    files = _split_source(sf01, str(staging), 6)
    checkpoint, output = str(tmp_path / "ckpt"), str(tmp_path / "out")
    for f in files[:3]:
        os.link(f, source / os.path.basename(f))
    jobs.region_funnel_stream(spark, str(source), checkpoint, output, max_files_per_trigger=1)
    for f in files[3:]:
        os.link(f, source / os.path.basename(f))
    # A second run with the same checkpoint picks up only the new files.
    result = jobs.region_funnel_stream(spark, str(source), checkpoint, output, max_files_per_trigger=2)
    batch = fn.funnel(tables.bid_log(spark, sf01), ["provincename", "cityname"])
    assert as_bag(result.collect()) == as_bag(batch.collect())
    # Running again with nothing new changes nothing.
    again = jobs.region_funnel_stream(spark, str(source), checkpoint, output)
    assert as_bag(again.collect()) == as_bag(batch.collect())


def test_hourly_funnel_counts_late_rows_in_their_hour(spark, sf01, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    _split_source(sf01, str(source), 4)
    result = jobs.hourly_funnel_stream(
        spark, str(source), str(tmp_path / "ckpt"), str(tmp_path / "out"), max_files_per_trigger=1
    )
    batch = fn.funnel(tables.bid_log(spark, sf01), [request_hour("requestdate").alias("hour")])
    assert as_bag(result.collect()) == as_bag(batch.collect())


def test_user_profiles_stream(spark, sf01, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    _split_source(sf01, str(source), 3)
    dictionary = side_inputs.app_dictionary(tables.app_dict_lines(spark, sf01))
    stop = tables.stop_words(spark, sf01)
    result = jobs.user_profiles_stream(
        spark, str(source), dictionary, stop, str(tmp_path / "ckpt"), str(tmp_path / "out"),
        max_files_per_trigger=1,
    )
    batch = profiles.user_profiles(tags.event_tags(tables.bid_log(spark, sf01), dictionary, stop))
    assert as_bag(result.collect()) == as_bag(batch.collect())


def test_stream_starts_on_empty_folder(spark, sf01, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    checkpoint, output = str(tmp_path / "ckpt"), str(tmp_path / "out")
    assert jobs.region_funnel_stream(spark, str(source), checkpoint, output).count() == 0
    _split_source(sf01, str(source), 2)
    result = jobs.region_funnel_stream(spark, str(source), checkpoint, output)
    batch = fn.funnel(tables.bid_log(spark, sf01), ["provincename", "cityname"])
    assert as_bag(result.collect()) == as_bag(batch.collect())


def test_compacted_stream_reads_only_newer_batches(spark, sf01, tmp_path):
    from bidlens.streaming.updates import SNAPSHOT_SUFFIX

    source, staging = tmp_path / "incoming", tmp_path / "staging"
    source.mkdir()
    staging.mkdir()
    files = _split_source(sf01, str(staging), 4)
    checkpoint, output = str(tmp_path / "ckpt"), str(tmp_path / "out")
    for f in files[:2]:
        os.link(f, source / os.path.basename(f))
    jobs.region_funnel_stream(spark, str(source), checkpoint, output, max_files_per_trigger=1, compact=True)
    assert os.path.isdir(output + SNAPSHOT_SUFFIX)
    for f in files[2:]:
        os.link(f, source / os.path.basename(f))
    result = jobs.region_funnel_stream(spark, str(source), checkpoint, output, max_files_per_trigger=1)
    batch = fn.funnel(tables.bid_log(spark, sf01), ["provincename", "cityname"])
    assert as_bag(result.collect()) == as_bag(batch.collect())
    jvm = spark.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = result._jdf.queryExecution().explainString(mode)
    pruned = [line for line in plan.splitlines() if line.startswith("PartitionFilters") and "batch" in line]
    assert pruned and ">" in pruned[0]


def test_profiles_stream_on_rocksdb_state(spark, sf01, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        source = tmp_path / "incoming"
        source.mkdir()
        _split_source(sf01, str(source), 2)
        dictionary = side_inputs.app_dictionary(tables.app_dict_lines(spark, sf01))
        stop = tables.stop_words(spark, sf01)
        result = jobs.user_profiles_stream(
            spark, str(source), dictionary, stop, str(tmp_path / "ckpt"), str(tmp_path / "out"),
            max_files_per_trigger=1,
        )
        batch = profiles.user_profiles(tags.event_tags(tables.bid_log(spark, sf01), dictionary, stop))
        assert as_bag(result.collect()) == as_bag(batch.collect())
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def test_streaming_ingest_equals_batch_and_resumes(spark, sf01, tmp_path):
    from bidlens.sources import raw_log
    from bidlens.streaming.ingest import ingest_stream

    lines = pq.read_table(tables.table_path(sf01, tables.LOG_LINES))
    source = tmp_path / "lines"
    source.mkdir()
    half = lines.num_rows // 2
    pq.write_table(lines.slice(0, half), str(source / "part-000.parquet"))
    folders = dict(
        events_out=str(tmp_path / "events"),
        rejected_out=str(tmp_path / "rejected"),
        checkpoint=str(tmp_path / "ckpt"),
    )
    ingest_stream(spark, str(source), **folders)
    pq.write_table(lines.slice(half), str(source / "part-001.parquet"))
    events, rejected = ingest_stream(spark, str(source), **folders)
    # A run with nothing new adds nothing.
    events, rejected = ingest_stream(spark, str(source), **folders)
    stored = tables.log_lines(spark, sf01)
    assert as_bag(events.collect()) == as_bag(raw_log.typed_events(stored).collect())
    assert as_bag(rejected.collect()) == as_bag(raw_log.rejected_lines(stored).collect())


def test_result_reader_ignores_interrupted_attempts(spark, sf01, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    _split_source(sf01, str(source), 2)
    checkpoint, output = str(tmp_path / "ckpt"), str(tmp_path / "out")
    first = jobs.region_funnel_stream(spark, str(source), checkpoint, output)
    # An attempt that died before committing leaves only a temporary folder behind.
    (tmp_path / "out" / "batch=99" / "run=interrupted" / "_temporary" / "0").mkdir(parents=True)
    again = jobs.region_funnel_stream(spark, str(source), checkpoint, output)
    assert as_bag(again.collect()) == as_bag(first.collect())


@pytest.mark.parametrize("name", ["region", "hourly", "profiles", "sessions"])
def test_batch_that_fails_after_its_write_counts_once(spark, sf001, tmp_path, monkeypatch, name):
    """The second batch is written and then fails; a restart with the same folders equals an undisturbed run."""
    source = tmp_path / "incoming"
    source.mkdir()
    _split_source(sf001, str(source), 4)
    sides = side_inputs.app_dictionary(tables.app_dict_lines(spark, sf001)), tables.stop_words(spark, sf001)
    stream, extra = {
        "region": (jobs.region_funnel_stream, ()),
        "hourly": (jobs.hourly_funnel_stream, ()),
        "profiles": (jobs.user_profiles_stream, sides),
        "sessions": (jobs.ad_sessions_stream, ()),
    }[name]
    run = lambda folder: stream(spark, str(source), *extra, str(tmp_path / folder / "ckpt"), str(tmp_path / folder / "out"), max_files_per_trigger=1)
    plain_writer = updates._writer

    def failing_writer(output):
        write = plain_writer(output)

        def write_then_fail(rows, batch_id):
            write(rows, batch_id)
            if batch_id == 1:
                raise OSError("made up for the test: the batch fails after its write")

        return write_then_fail

    with monkeypatch.context() as patched:
        patched.setattr(updates, "_writer", failing_writer)
        with pytest.raises(Exception, match="made up for the test"):
            run("failed")
    assert as_bag(run("failed").collect()) == as_bag(run("undisturbed").collect())


def test_streaming_ingest_starts_on_an_empty_folder(spark, tmp_path):
    from bidlens.streaming.ingest import ingest_stream

    source = tmp_path / "incoming"
    source.mkdir()
    events, rejected = ingest_stream(spark, str(source), str(tmp_path / "events"), str(tmp_path / "rejected"), str(tmp_path / "ckpt"))
    assert events.count() == rejected.count() == 0
