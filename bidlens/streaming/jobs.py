"""Streaming versions of the region funnel, the hourly funnel and the user profiles.

Each job reads the ad events as a stream of Parquet files, keeps its aggregate in a
checkpoint and returns the current result once all available input is processed. Pass
the same ``checkpoint`` and ``output`` folders to a later call to resume: it reads only
the files that arrived since. Without them, each call starts a fresh stream in new
folders under the session's shared checkpoint folder.

Pass ``compact=True`` to write a snapshot of the result after a run, so later reads
skip the update batches it covers (see ``bidlens.streaming.updates``).

No watermark is set: a late row always updates its own group (the hourly funnel counts
a late row in the hour of its request time), which keeps the state as large as the
number of groups - hours, regions or (user, tag) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidlens.functions.dates import is_valid_request_time, request_hour, request_second
from bidlens.operators import funnel as fn
from bidlens.operators import tags
from bidlens.schema import EVENT_SCHEMA
from bidlens.plans.sql_fragments import VALID_REQUEST_TIME
from bidlens.session import is_file, new_output_path
from bidlens.sources import side_inputs, tables
from bidlens.streaming.updates import compact_updates, current_result, run_updates

# Files read per micro-batch, so a first run over a large folder is split into batches
# of bounded size instead of one batch holding everything.
FILES_PER_TRIGGER = 1000

FUNNEL_TYPES = ", ".join(
    [f"{m} bigint" for m in fn.COUNT_METRICS] + [f"{m} double" for m in fn.MONEY_METRICS]
)


def parquet_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None
) -> DataFrame:
    """Parquet files under ``source`` as a stream; a single file is read through its folder.

    The file source watches folders, so a single file is read from its folder with a
    file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(source)


def event_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    schema: StructType = EVENT_SCHEMA,
) -> DataFrame:
    """The ad events under ``source`` (a Parquet folder, or a single Parquet file) as a stream.

    A folder is watched for new files; it may still be empty when the stream starts,
    since the schema is the fixed event layout.
    """
    return parquet_stream(spark, source, schema, max_files_per_trigger)


def output_folders(spark: SparkSession, name: str, checkpoint: str | None, output: str | None) -> tuple[str, str]:
    if checkpoint and output:
        return checkpoint, output
    base = new_output_path(spark, name)
    return checkpoint or f"{base}/checkpoint", output or f"{base}/updates"


def region_funnel_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    compact: bool = False,
) -> DataFrame:
    """Standard funnel per province and city over the events streamed from ``source``."""
    checkpoint, output = output_folders(spark, "stream_region_funnel", checkpoint, output)
    events = event_stream(spark, source, max_files_per_trigger)
    keys = ["provincename", "cityname"]
    schema = f"provincename string, cityname string, {FUNNEL_TYPES}"
    run_updates(fn.funnel(events, keys), checkpoint, output)
    if compact:
        compact_updates(spark, output, keys, fn.METRICS, schema)
    return current_result(spark, output, keys, fn.METRICS, schema)


def hourly_funnel_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    compact: bool = False,
) -> DataFrame:
    """Standard funnel per request hour over streamed events; late rows join their own hour."""
    checkpoint, output = output_folders(spark, "stream_hourly_funnel", checkpoint, output)
    events = event_stream(spark, source, max_files_per_trigger)
    report = fn.funnel(events, [request_hour("requestdate").alias("hour")])
    schema = f"hour string, {FUNNEL_TYPES}"
    run_updates(report, checkpoint, output)
    if compact:
        compact_updates(spark, output, ["hour"], fn.METRICS, schema)
    return current_result(spark, output, ["hour"], fn.METRICS, schema)


def user_profiles_stream(
    spark: SparkSession,
    source: str,
    dictionary: DataFrame,
    stop_words: DataFrame,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    compact: bool = False,
) -> DataFrame:
    """``(user_key, tag, weight)`` profiles over streamed events with fixed side inputs."""
    checkpoint, output = output_folders(spark, "stream_user_profiles", checkpoint, output)
    events = event_stream(spark, source, max_files_per_trigger)
    tag_rows = tags.event_tags(events, dictionary, stop_words)
    profiles = tag_rows.groupBy("user_key", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))
    keys, schema = ["user_key", "tag"], "user_key string, tag string, weight bigint"
    run_updates(profiles, checkpoint, output)
    if compact:
        compact_updates(spark, output, keys, ["weight"], schema)
    return current_result(spark, output, keys, ["weight"], schema)


def ad_sessions_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    compact: bool = False,
) -> DataFrame:
    """One row per ad session over streamed events: its first request, impression and click, and the seconds between the last two.

    Minima don't depend on order or repeats, so late and replayed rows change nothing. The state holds one row per session.
    """
    checkpoint, output = output_folders(spark, "stream_ad_sessions", checkpoint, output)
    effective = F.col("iseffective") == 1
    steps = {
        "request_at": (F.col("requestmode") == 1) & (F.col("processnode") >= 1),
        "impression_at": (F.col("requestmode") == 2) & effective,
        "click_at": (F.col("requestmode") == 3) & effective,
    }
    first = [F.min(F.when(step & is_valid_request_time("requestdate"), F.col("requestdate"))).alias(name) for name, step in steps.items()]
    events = event_stream(spark, source, max_files_per_trigger)
    sessions = events.groupBy("sessionid").agg(F.min("adplatformproviderid").alias("adplatformproviderid"), *first)
    values = ["adplatformproviderid", *steps]
    schema = "sessionid string, adplatformproviderid int, request_at string, impression_at string, click_at string"
    run_updates(sessions, checkpoint, output)
    if compact:
        compact_updates(spark, output, ["sessionid"], values, schema)
    result = current_result(spark, output, ["sessionid"], values, schema)
    return result.withColumn("seconds_to_click", request_second("click_at") - request_second("impression_at"))


def stream_region_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region funnel kept up to date over ``bid_log`` read as a stream."""
    return region_funnel_stream(spark, tables.table_path(tables_dir, tables.BID_LOG))


def stream_hourly_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly funnel kept up to date over ``bid_log`` read as a stream."""
    return hourly_funnel_stream(spark, tables.table_path(tables_dir, tables.BID_LOG))


def stream_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User profiles kept up to date over ``bid_log`` read as a stream."""
    dictionary = side_inputs.app_dictionary(tables.app_dict_lines(spark, tables_dir))
    return user_profiles_stream(
        spark,
        tables.table_path(tables_dir, tables.BID_LOG),
        dictionary,
        tables.stop_words(spark, tables_dir),
    )


def stream_ad_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's request, impression and click in one row, kept up to date over ``bid_log`` read as a stream."""
    return ad_sessions_stream(spark, tables.table_path(tables_dir, tables.BID_LOG))


STREAM_AD_SESSIONS_SQL = f"""
SELECT *, date_diff('second', strptime(impression_at, '%Y-%m-%d %H:%M:%S'), strptime(click_at, '%Y-%m-%d %H:%M:%S')) AS seconds_to_click
FROM (
  SELECT sessionid, min(adplatformproviderid) AS adplatformproviderid,
    min(requestdate) FILTER (requestmode = 1 AND processnode >= 1 AND {VALID_REQUEST_TIME}) AS request_at,
    min(requestdate) FILTER (requestmode = 2 AND iseffective = 1 AND {VALID_REQUEST_TIME}) AS impression_at,
    min(requestdate) FILTER (requestmode = 3 AND iseffective = 1 AND {VALID_REQUEST_TIME}) AS click_at
  FROM bid_log GROUP BY sessionid
)
"""
