"""Streaming ingest: raw log lines into the typed event table as they arrive.

Two streaming queries read the same line source: one writes the typed events (lines
with at least 85 fields), the other the rejected lines with their field count. Both use
Spark's Parquet file sink, whose commit log in ``<out>/_spark_metadata`` makes the
output exactly-once: a batch replayed after a failure does not add rows twice, and
readers of the folder see only committed files. Each query keeps its own checkpoint,
so a stop and restart resumes with the files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bidlens.session import new_output_path
from bidlens.sources import raw_log, tables
from bidlens.streaming.jobs import FILES_PER_TRIGGER, parquet_stream

# Layout of a stored table of raw log lines.
LOG_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
    ]
)


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored raw log lines (``file_name, line_no, value`` Parquet) under ``source`` as a stream."""
    return parquet_stream(spark, source, LOG_LINE_SCHEMA, max_files_per_trigger)


def _run(frame: DataFrame, out: str, checkpoint: str) -> None:
    query = (
        frame.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming ingest failed: {query.exception()}")


def ingest_stream(
    spark: SparkSession,
    source: str,
    events_out: str,
    rejected_out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> tuple[DataFrame, DataFrame]:
    """Ingest every line available under ``source``; returns (events, rejected) as written.

    Call again with the same folders to pick up lines that arrived since.
    """
    lines = line_stream(spark, source, max_files_per_trigger)
    events, rejected = raw_log.typed_events(lines), raw_log.rejected_lines(lines)
    _run(events, events_out, f"{checkpoint}/events")
    _run(rejected, rejected_out, f"{checkpoint}/rejected")
    # With a fixed schema the result can be read before the first line has arrived.
    return spark.read.schema(events.schema).parquet(events_out), spark.read.schema(rejected.schema).parquet(rejected_out)


def stream_ingest_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed events of ``log_lines`` read as a stream and written exactly once."""
    base = new_output_path(spark, "stream_ingest_raw_log")
    events, _ = ingest_stream(
        spark,
        tables.table_path(tables_dir, tables.LOG_LINES),
        f"{base}/events",
        f"{base}/rejected",
        f"{base}/checkpoint",
    )
    return events
