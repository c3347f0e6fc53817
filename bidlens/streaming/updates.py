"""Keep an aggregate up to date over a stream, with exactly-once results across restarts.

A streaming aggregation keeps its running state in the query's checkpoint (Spark's
state store), so after a stop or a lost executor it resumes from the last committed
micro-batch: no input row is counted twice and none is missed. Each micro-batch emits
only the keys it changed (update mode). ``foreachBatch`` appends those rows under
``<output>/batch=<id>/run=<attempt>``; a replayed batch writes the same values again
under a new attempt, so nothing is ever overwritten or deleted. The current result is
the newest row of every key, read with one aggregation over the update log.

A long-running stream can be compacted between runs: ``compact_updates`` writes the
current result as a snapshot under ``<output>.snapshots/upto=<batch>/run=<attempt>``.
Later reads start from the newest complete snapshot and only read the batches after
it (the batch number is a partition column, so older batches are pruned, not listed
row by row). Older snapshots and batches stay where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.session import SUCCESS_MARKER, list_folder, path_exists

BATCH_COLUMN = "batch"
SNAPSHOT_SUFFIX = ".snapshots"


def _latest_snapshot(spark: SparkSession, output: str) -> tuple[int, str] | None:
    """``(batch, folder)`` of the newest snapshot whose write committed, if any."""
    root = output + SNAPSHOT_SUFFIX
    if not path_exists(spark, root):
        return None
    best = None
    for name, full, is_folder in list_folder(spark, root):
        if not (is_folder and name.startswith("upto=")):
            continue
        upto = int(name.split("=", 1)[1])
        for _, run, run_is_folder in list_folder(spark, full):
            done = f"{run}/{SUCCESS_MARKER}"
            if run_is_folder and path_exists(spark, done) and (best is None or upto > best[0]):
                best = (upto, run)
    return best


def _writer(output: str):
    def write_batch(updates: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        updates.write.parquet(f"{output}/{BATCH_COLUMN}={batch_id}/run={attempt}")

    return write_batch


def run_updates(
    aggregated: DataFrame,
    checkpoint: str,
    output: str,
    query_name: str | None = None,
    timeout_seconds: float | None = None,
) -> None:
    """Run a streaming aggregation over all input available now, logging its updates.

    Calling it again with the same ``checkpoint`` and ``output`` picks up only input that
    arrived since; the state in the checkpoint carries the totals forward.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_writer(output))
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _log(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The update log, read with its known layout so empty attempt folders cannot upset it."""
    layout = f"{schema}, {BATCH_COLUMN} int, run string"
    return spark.read.schema(layout).option("basePath", output).parquet(output)


def _versions(
    spark: SparkSession, output: str, keys, values, schema: str, upto: int | None = None
) -> DataFrame | None:
    """Rows ``(keys, values, batch)`` from the newest snapshot and the batches after it."""
    parts = []
    snapshot = _latest_snapshot(spark, output)
    start = -1
    if snapshot is not None:
        start, folder = snapshot
        parts.append(
            spark.read.schema(schema)
            .parquet(folder)
            .select(*keys, *values, F.lit(start).cast("long").alias(BATCH_COLUMN))
        )
    if path_exists(spark, output):
        log = _log(spark, output, schema)
        newer = log.where(F.col(BATCH_COLUMN) > start)
        if upto is not None:
            newer = newer.where(F.col(BATCH_COLUMN) <= upto)
        parts.append(newer.select(*keys, *values, F.col(BATCH_COLUMN).cast("long")))
    if not parts:
        return None
    rows = parts[0]
    for extra in parts[1:]:
        rows = rows.unionByName(extra)
    return rows


def current_result(
    spark: SparkSession,
    output: str,
    keys: Sequence[str],
    values: Sequence[str],
    schema: str,
    upto: int | None = None,
) -> DataFrame:
    """The newest row of every key; ``schema`` (keys then values) when nothing ran yet."""
    rows = _versions(spark, output, list(keys), list(values), schema, upto)
    if rows is None:
        return spark.createDataFrame([], schema)
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def compact_updates(
    spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str], schema: str
) -> int | None:
    """Write the current result as a snapshot; returns the last batch it covers.

    Run it while no stream writes to ``output`` (for example right after a run that
    processed all available input). Returns None when there is nothing to compact.
    """
    if not path_exists(spark, output):
        return None
    last = _log(spark, output, schema).agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return None
    snapshot = _latest_snapshot(spark, output)
    if snapshot is not None and snapshot[0] >= last:
        return snapshot[0]
    result = current_result(spark, output, keys, values, schema, upto=last)
    attempt = uuid.uuid4().hex[:12]
    result.write.parquet(f"{output}{SNAPSHOT_SUFFIX}/upto={last}/run={attempt}")
    return int(last)
