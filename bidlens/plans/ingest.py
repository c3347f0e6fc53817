"""Ingest of the raw log lines into the typed event table, with a quarantine of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.session import new_output_path
from bidlens.sinks import clustered
from bidlens.sinks.files import write_parquet
from bidlens.sources import raw_log, tables


def ingest_raw_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Type every log line with 85 or more fields and write the events as snappy Parquet.

    Returns the written table read back, so later steps start from the stored copy.
    """
    events = raw_log.typed_events(tables.log_lines(spark, tables_dir))
    path = target or new_output_path(spark, "bid_log")
    write_parquet(events, path)
    return spark.read.parquet(path)


def ingest_rejected_lines(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the lines ingest drops (fewer than 85 fields) to a quarantine folder and return them."""
    rejected = raw_log.rejected_lines(tables.log_lines(spark, tables_dir))
    path = target or new_output_path(spark, "rejected_log_lines")
    write_parquet(rejected, path)
    return spark.read.parquet(path)


INGEST_REJECTED_LINES_SQL = """
SELECT file_name, line_no, value,
  CAST(length(value) - length(replace(value, ',', '')) + 1 AS INTEGER) AS field_count
FROM log_lines
WHERE length(value) - length(replace(value, ',', '')) + 1 < 85
"""


def clustered_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the events so that lookups by province, app or day skip most files; returns how many files each value needs."""
    events = tables.bid_log(spark, tables_dir)
    path = new_output_path(spark, "clustered-events")
    clustered.write_clustered(events, path)
    return clustered.lookup_costs(events, path)
