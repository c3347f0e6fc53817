"""Raw log text to typed events: field counts, lenient parsing and a compressed round trip."""

from __future__ import annotations

import bz2

from pyspark.sql import functions as F

from bidlens.schema import EVENT_COLUMN_NAMES, EVENT_COLUMNS, FIELD_COUNT
from bidlens.sinks.files import write_parquet
from bidlens.sources.raw_log import read_log_text, rejected_lines, typed_events


def _line(values: dict) -> str:
    fields = [""] * FIELD_COUNT
    for name, text in values.items():
        fields[EVENT_COLUMN_NAMES.index(name)] = text
    return ",".join(fields)


def _lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.log", i, v) for i, v in enumerate(lines, start=1)], "file_name string, line_no long, value string"
    )


def test_field_counts(spark):
    # Made-up log lines, several deliberately malformed, for the test.
    full = _line({"sessionid": "s1"})
    lines = [
        "",                                   # one field: dropped
        ",".join([""] * 84),                  # 84 fields: dropped
        "," * 84,                             # 85 empty fields: kept
        full + ",extra",                      # 86 fields: kept, last ignored
        ",".join(EVENT_COLUMN_NAMES),         # header line: kept as data
        full.replace("s1", "a,b", 1),         # comma inside a field: 86 fields, shifted
    ]
    df = _lines_df(spark, lines)
    events = typed_events(df).collect()
    assert len(events) == 4
    rejected = {r.line_no: r.field_count for r in rejected_lines(df).collect()}
    assert rejected == {1: 1, 2: 84}
    empty = events[0]
    assert all(
        empty[name] == ("" if kind == "string" else 0) for name, kind in EVENT_COLUMNS
    )
    assert events[1].sessionid == "s1"
    assert events[2].advertisersid == 0 and events[2].sessionid == "sessionid"
    assert events[3].sessionid == "a" and events[3].advertisersid == 0


def test_every_line_accounted_for_once(spark, sf01):
    from bidlens.sources import tables

    lines = tables.log_lines(spark, sf01)
    assert typed_events(lines).count() + rejected_lines(lines).count() == lines.count()


def test_lenient_fields(spark):
    # A made-up line whose numbers are written in odd ways on purpose.
    line = _line({"adorderid": "+7", "requestmode": "007", "client": " 7", "winprice": " 7",
                  "adpayment": "1.5f", "bidprice": "nan", "adprice": "NaN", "rate": "1e3"})
    row = typed_events(_lines_df(spark, [line])).first()
    assert (row.adorderid, row.requestmode, row.client) == (7, 7, 0)
    assert (row.winprice, row.adpayment, row.bidprice, row.rate) == (7.0, 1.5, 0.0, 1000.0)
    assert row.adprice != row.adprice  # NaN


def test_bzip2_text_to_parquet_round_trip(spark, tmp_path):
    lines = [_line({"sessionid": f"s{i}", "adorderid": str(i), "winprice": f"{i}.5"}) for i in range(50)]
    lines.append("short,line")
    raw = tmp_path / "collector-000.log.bz2"
    raw.write_bytes(bz2.compress(("\n".join(lines) + "\n").encode("utf-8")))
    events = typed_events(read_log_text(spark, str(raw)))
    out = str(tmp_path / "events")
    write_parquet(events, out)
    back = spark.read.parquet(out)
    assert back.schema.names == EVENT_COLUMN_NAMES
    assert back.count() == 50
    assert back.agg(F.sum("adorderid"), F.sum("winprice")).first() == (sum(range(50)), sum(i + 0.5 for i in range(50)))
