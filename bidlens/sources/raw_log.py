"""Ingest of the raw ad log: comma-separated text lines into the typed event table.

A line is split at every comma with empty fields kept; there is no quoting, so a comma
inside a field shifts the later fields right. Lines with fewer than 85 fields are
dropped (and can be quarantined with ``rejected_lines``); fields past the 85th are
ignored. Each field is typed by its position: strings verbatim (a missing one is
``''``), ints and doubles parsed leniently, with 0 for anything the JVM parsers reject.
Ingest therefore never yields NULL.

Everything is one narrow ``select`` over the lines: no shuffle, no Python, and the
split runs once per line however many columns are produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.text import lenient_double, lenient_int
from bidlens.schema import EVENT_COLUMNS, FIELD_COUNT

FIELD_SEPARATOR = ","


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files as ``(file_name, value)``; compressed files (e.g. ``.bz2``) are read by extension."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line) and ``field_count`` (commas + 1)."""
    fields = F.split(F.col("value"), FIELD_SEPARATOR, -1)
    return lines.withColumn("fields", fields).withColumn("field_count", F.size("fields"))


def _typed(field, kind: str):
    if kind == "int":
        return lenient_int(field)
    if kind == "double":
        return lenient_double(field)
    return field


def typed_events(lines: DataFrame) -> DataFrame:
    """The 85 typed event columns of every line with at least 85 fields."""
    split = with_fields(lines).where(F.col("field_count") >= FIELD_COUNT)
    cols = [
        _typed(F.col("fields")[i], kind).alias(name)
        for i, (name, kind) in enumerate(EVENT_COLUMNS)
    ]
    return split.select(*cols)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that ingest drops: ``(file_name, line_no, value, field_count)`` with fewer than 85 fields."""
    return (
        with_fields(lines)
        .where(F.col("field_count") < FIELD_COUNT)
        .select("file_name", "line_no", "value", F.col("field_count").cast("int"))
    )
