"""The clustered event table holds every event, and lookups by province, app and day skip most of its files."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from bidlens.functions.dates import request_day
from bidlens.schema import EVENT_COLUMN_NAMES
from bidlens.sinks import clustered
from bidlens.sources import tables


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_lookups_read_at_most_a_third_of_the_files(spark, data_root, table_set, tmp_path):
    events = tables.bid_log(spark, f"{data_root}/{table_set}")
    path = str(tmp_path / "events")
    clustered.write_clustered(events, path)
    stored = clustered.read_clustered(spark, path)
    assert stored.columns == [*EVENT_COLUMN_NAMES, "day"]
    assert stored.drop("day").exceptAll(events).isEmpty() and events.exceptAll(stored.drop("day")).isEmpty()

    limits = []
    for file in glob.glob(f"{path}/**/*.parquet", recursive=True):
        columns = pq.read_table(file, columns=clustered.LOOKUP_COLUMNS, partitioning=None).to_pydict()
        limits.append({c: (min(v for v in values if v is not None), max(v for v in values if v is not None)) if any(v is not None for v in values) else None for c, values in columns.items()})
    costs = clustered.lookup_costs(events, path).collect()
    total = events.count()
    for row in costs:
        own = [m[row["filter_column"]] for m in limits]
        assert row["files"] == len(limits)
        assert row["files_to_read"] == sum(m is not None and m[0] <= row["value"] <= m[1] for m in own)
        assert row["files_to_read"] / row["files"] <= 1 / 3 + row["matching_rows"] / total
    days = {r["value"]: r["matching_rows"] for r in costs if r["filter_column"] == "day"}
    assert days == {r[0]: r[1] for r in events.groupBy(request_day("requestdate")).count().collect() if r[0] is not None}


def test_a_table_that_lost_rows_is_noticed(spark, sf001, tmp_path, monkeypatch):
    events = tables.bid_log(spark, sf001)
    read = clustered.read_clustered
    monkeypatch.setattr(clustered, "read_clustered", lambda s, path: read(s, path).limit(10))
    with pytest.raises(RuntimeError, match="doesn't hold"):
        clustered.write_clustered(events, str(tmp_path / "events"))


def test_no_events(spark, sf001, tmp_path):
    none = tables.bid_log(spark, sf001).where("false")
    assert clustered._contents(none) == (0, None)
