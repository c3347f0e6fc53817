"""Users' visits over a stream of ad events: a visit ends with 30 minutes of silence.

Every micro-batch adds its rows to the visits still open and writes one folder, ``<output>/batch=<id>/run=<attempt>``, split into
``closed=true`` and ``closed=false``. The next batch only reads the open ones back, so what is carried along shrinks once visits close.
Late rows are never dropped: they make visits of their own, which are joined with their neighbours, closed or not, when the result is read.

The stream's checkpoint tells which files each batch had. A batch that is repeated after a stop writes a new attempt
with the same visits, and readers take one complete attempt of each batch. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.dates import request_second
from bidlens.operators.identity import user_key
from bidlens.plans.sql_fragments import USER_KEY, VALID_REQUEST_TIME
from bidlens.session import complete_runs
from bidlens.sources import tables
from bidlens.streaming.jobs import FILES_PER_TRIGGER, event_stream, output_folders

SILENCE_SECONDS = 1800
VISIT_TYPES = "user_key string, visit_start string, visit_end string, events bigint"
COLUMNS = ["user_key", "visit_start", "visit_end", "events"]


def joined_visits(parts: DataFrame) -> DataFrame:
    """Parts of visits (``user_key, visit_start, visit_end, events``) joined wherever less than 30 minutes lie between them.

    The result doesn't depend on how the rows of a visit were split into parts, or on their order.
    """
    timed = parts.withColumn("start", request_second("visit_start")).withColumn("end", request_second("visit_end"))
    of_user = Window.partitionBy("user_key").orderBy("start", "end")
    silence = F.col("start") - F.max("end").over(of_user.rowsBetween(Window.unboundedPreceding, -1))
    begins = timed.withColumn("begins", F.when(silence < SILENCE_SECONDS, 0).otherwise(1))
    numbered = begins.withColumn("visit", F.sum("begins").over(of_user.rowsBetween(Window.unboundedPreceding, 0)))
    found = numbered.groupBy("user_key", "visit").agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("events").alias("events"))
    return found.select(COLUMNS)


def _seconds_with_events(events: DataFrame) -> DataFrame:
    """The smallest parts of visits: one row for each user and second, however busy."""
    rows = events.select(user_key().alias("user_key"), F.col("requestdate").alias("visit_start")).where("user_key IS NOT NULL")
    counted = rows.where(request_second("visit_start").isNotNull()).groupBy("user_key", "visit_start").agg(F.count("*").alias("events"))
    return counted.withColumn("visit_end", F.col("visit_start"))


def _runs(spark: SparkSession, output: str) -> dict[int, str]:
    return {int(batch): run for batch, run in complete_runs(spark, output).items()}


def _read(spark: SparkSession, folders: list[str], output: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], f"{VISIT_TYPES}, closed boolean")
    return spark.read.schema(f"{VISIT_TYPES}, closed boolean").option("basePath", output).parquet(*folders)


def _writer(output: str):
    def write(events: DataFrame, batch: int) -> None:
        spark = events.sparkSession
        earlier = {b: run for b, run in _runs(spark, output).items() if b < batch}
        still_open = _read(spark, [earlier[max(earlier)]] if earlier else [], output).where("NOT closed")
        visits = joined_visits(_seconds_with_events(events).unionByName(still_open.select(COLUMNS)))
        now = events.agg(F.max(request_second("requestdate"))).first()[0]
        closed = F.coalesce(F.lit(now) - request_second("visit_end") >= SILENCE_SECONDS, F.lit(False))
        visits.withColumn("closed", closed).write.partitionBy("closed").parquet(f"{output}/batch={batch}/run={uuid.uuid4().hex[:12]}")

    return write


def user_visits_stream(spark: SparkSession, source: str, checkpoint: str | None = None, output: str | None = None, max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """``user_key, visit_start, visit_end, events`` of all visits, after processing the events that arrived under ``source`` since the last call.

    Rows without a user or a valid time don't count; repeated rows count each time.
    """
    checkpoint, output = output_folders(spark, "stream_user_visits", checkpoint, output)
    events = event_stream(spark, source, max_files_per_trigger)
    query = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_writer(output)).trigger(availableNow=True).start()
    query.awaitTermination()
    runs = _runs(spark, output)
    visits = _read(spark, list(runs.values()), output)
    # Open visits of earlier batches live on in later ones.
    ended = visits.where("closed")
    last = _read(spark, [runs[max(runs)]] if runs else [], output).where("NOT closed")
    return joined_visits(ended.unionByName(last).select(COLUMNS))


def stream_user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, kept up to date over ``bid_log`` read as a stream."""
    return user_visits_stream(spark, tables.table_path(tables_dir, tables.BID_LOG))


STREAM_USER_VISITS_SQL = f"""
WITH e AS (SELECT {USER_KEY} AS k, requestdate, strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS t FROM bid_log WHERE {VALID_REQUEST_TIME}),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY k ORDER BY t) < INTERVAL 30 MINUTE AS goes_on FROM e WHERE k IS NOT NULL),
v AS (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY k ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT k AS user_key, min(requestdate) AS visit_start, max(requestdate) AS visit_end, count(*) AS events FROM v GROUP BY k, visit
"""
