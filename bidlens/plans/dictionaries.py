"""App dictionary, stop words and app-name lookups, each a job of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.text import not_blank
from bidlens.operators import app_names, name_history
from bidlens.plans.sql_fragments import APP_DICTIONARY, VALID_REQUEST_TIME
from bidlens.plans.sql_fragments import not_blank as sql_not_blank
from bidlens.session import new_output_path, stored
from bidlens.sinks.files import write_parquet
from bidlens.sources import side_inputs, tables


def _dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return side_inputs.app_dictionary(tables.app_dict_lines(spark, tables_dir))


def app_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(appid, dict_name)`` from the raw export, the later line winning."""
    return _dictionary(spark, tables_dir)


APP_DICTIONARY_SQL = APP_DICTIONARY


def stop_word_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stop words, verbatim."""
    return side_inputs.stop_word_set(tables.stop_words(spark, tables_dir))


STOP_WORD_SET_SQL = "SELECT DISTINCT word FROM stop_words"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.bid_log(spark, tables_dir).select("sessionid", "appid", "appname")


def join_app_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: own app name, else the dictionary name, else ``unknow``."""
    named = app_names.with_app_name(_events(spark, tables_dir), _dictionary(spark, tables_dir))
    return named.select("sessionid", "appid", "appname", "app_name")


JOIN_APP_NAME_SQL = f"""
SELECT b.sessionid, b.appid, b.appname,
  CASE WHEN {sql_not_blank("b.appname")} THEN b.appname
       WHEN d.appid IS NOT NULL THEN d.dict_name
       ELSE 'unknow' END AS app_name
FROM bid_log b LEFT JOIN ({APP_DICTIONARY}) d ON b.appid = d.appid
"""


def join_app_name_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: the app report's own rule (blank names kept, others looked up)."""
    named = app_names.with_app_name(
        _events(spark, tables_dir), _dictionary(spark, tables_dir), app_names.AS_WRITTEN
    )
    return named.select("sessionid", "appid", "appname", "app_name")


JOIN_APP_NAME_AS_WRITTEN_SQL = f"""
SELECT b.sessionid, b.appid, b.appname,
  CASE WHEN NOT {sql_not_blank("b.appname")} THEN b.appname
       WHEN d.appid IS NOT NULL THEN d.dict_name
       ELSE 'unknow' END AS app_name
FROM bid_log b LEFT JOIN ({APP_DICTIONARY}) d ON b.appid = d.appid
"""


def join_app_name_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: own app name, else the published store's name, else NULL."""
    named = app_names.with_stored_app_name(
        _events(spark, tables_dir), tables.app_store(spark, tables_dir)
    )
    return named.select("sessionid", "appid", "appname", "app_name")


JOIN_APP_NAME_STORED_SQL = f"""
SELECT b.sessionid, b.appid, b.appname,
  CASE WHEN {sql_not_blank("b.appname")} THEN b.appname ELSE s.app_name END AS app_name
FROM bid_log b LEFT JOIN app_store s ON b.appid = s.appid
"""


def app_name_or_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event, for tagging: own name, dictionary name, the app ID, or NULL."""
    named = app_names.with_app_name_or_id(
        _events(spark, tables_dir), _dictionary(spark, tables_dir)
    )
    return named.select("sessionid", "appid", "appname", "app_name")


APP_NAME_OR_ID_SQL = f"""
SELECT b.sessionid, b.appid, b.appname,
  CASE WHEN {sql_not_blank("b.appname")} THEN b.appname
       WHEN {sql_not_blank("b.appid")} THEN (CASE WHEN d.appid IS NOT NULL THEN d.dict_name ELSE b.appid END)
  END AS app_name
FROM bid_log b LEFT JOIN ({APP_DICTIONARY}) d ON b.appid = d.appid
"""


def merge_app_store(store: DataFrame, dictionary: DataFrame, published_at=None) -> DataFrame:
    """The store after publishing ``dictionary``: ``(appid, app_name, updated_at)``.

    Every dictionary entry replaces or adds its app ID (an empty name included); stored
    apps absent from the dictionary survive. An entry whose name did not change keeps
    its old ``updated_at``, so publishing the same file twice gives the same store.
    """
    stamp = published_at if published_at is not None else F.current_timestamp()
    old = store.select(
        "appid", F.col("app_name").alias("_old_name"), F.col("updated_at").alias("_old_at")
    )
    new = dictionary.select("appid", F.col("dict_name").alias("_new_name"))
    merged = old.join(new, "appid", "full_outer")
    in_new = F.col("_new_name").isNotNull()
    unchanged = F.col("_old_name").eqNullSafe(F.col("_new_name"))
    return merged.select(
        "appid",
        F.when(in_new, F.col("_new_name")).otherwise(F.col("_old_name")).alias("app_name"),
        F.when(in_new & ~unchanged, stamp).otherwise(F.col("_old_at")).alias("updated_at"),
    )


def publish_app_dictionary(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the dictionary export into the store and write the result as a new snapshot.

    Repeated app IDs are resolved first (the later line wins). The snapshot goes to a
    folder no earlier run used, so the previous store stays readable; the returned
    DataFrame reads the written snapshot back as ``(appid, app_name)``.
    """
    merged = merge_app_store(tables.app_store(spark, tables_dir), _dictionary(spark, tables_dir))
    path = target or new_output_path(spark, "app_store")
    write_parquet(merged, path)
    return spark.read.parquet(path).select("appid", "app_name")


PUBLISH_APP_DICTIONARY_SQL = f"""
SELECT coalesce(d.appid, s.appid) AS appid,
  CASE WHEN d.appid IS NOT NULL THEN d.dict_name ELSE s.app_name END AS app_name
FROM app_store s FULL OUTER JOIN ({APP_DICTIONARY}) d ON s.appid = d.appid
"""


def dictionary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: events, events with an app ID, and how many the dictionary and store can name.

    Events are first counted per app ID (a partial aggregate, so a hot app costs one row
    per task); the lookups then join the small per-app table, never the event table.
    """
    per_app = tables.bid_log(spark, tables_dir).groupBy("appid").agg(F.count("*").alias("n"))
    dict_ids = _dictionary(spark, tables_dir).select(
        F.col("appid").alias("_d"), F.lit(True).alias("in_dict")
    )
    store_ids = tables.app_store(spark, tables_dir).select(
        F.col("appid").alias("_s"), F.lit(True).alias("in_store")
    )
    joined = per_app.join(dict_ids, per_app["appid"] == F.col("_d"), "left").join(
        store_ids, per_app["appid"] == F.col("_s"), "left"
    )
    in_dict = F.coalesce(F.col("in_dict"), F.lit(False))
    in_store = F.coalesce(F.col("in_store"), F.lit(False))
    has_id = not_blank("appid")
    zero = F.lit(0).cast("bigint")
    return joined.agg(
        F.coalesce(F.sum("n"), zero).alias("events"),
        F.coalesce(F.sum(F.when(has_id, F.col("n"))), zero).alias("with_appid"),
        F.coalesce(F.sum(F.when(in_dict, F.col("n"))), zero).alias("in_dictionary"),
        F.coalesce(F.sum(F.when(in_store, F.col("n"))), zero).alias("in_store"),
        F.count_if(has_id & ~in_dict & ~in_store).alias("missing_appids"),
    )


DICTIONARY_COVERAGE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS events,
  CAST(count_if({sql_not_blank("b.appid")}) AS BIGINT) AS with_appid,
  CAST(count_if(coalesce(b.appid IN (SELECT appid FROM ({APP_DICTIONARY})), false)) AS BIGINT) AS in_dictionary,
  CAST(count_if(coalesce(b.appid IN (SELECT appid FROM app_store), false)) AS BIGINT) AS in_store,
  CAST(count(DISTINCT CASE WHEN {sql_not_blank("b.appid")}
        AND b.appid NOT IN (SELECT appid FROM ({APP_DICTIONARY}))
        AND b.appid NOT IN (SELECT appid FROM app_store) THEN b.appid END) AS BIGINT) AS missing_appids
FROM bid_log b
"""


def app_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: the app name valid at its time, and from when to when the app kept it. Stores the history, one row per app and name span."""
    events = tables.bid_log(spark, tables_dir)
    spans = stored(name_history.name_spans(events, tables.app_store(spark, tables_dir)), "app-name-history")
    return name_history.with_valid_name(events, spans)


APP_NAME_HISTORY_SQL = f"""
WITH l AS (SELECT *, CASE WHEN {VALID_REQUEST_TIME} THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS t FROM bid_log),
s AS (
  SELECT appid, t, min(name) AS name
  FROM (SELECT appid, t, appname AS name FROM l UNION ALL SELECT appid, date_trunc('second', updated_at), app_name FROM app_store)
  WHERE t IS NOT NULL AND {sql_not_blank("appid")} AND {sql_not_blank("name")} GROUP BY ALL
),
c AS (SELECT *, lag(name) OVER (PARTITION BY appid ORDER BY t) AS earlier FROM s),
h AS (SELECT appid, name, t, lead(t) OVER (PARTITION BY appid ORDER BY t) AS until FROM c WHERE earlier IS DISTINCT FROM name)
SELECT l.sessionid, l.appid, l.requestdate, h.name AS app_name,
  strftime(h.t, '%Y-%m-%d %H:%M:%S') AS name_from, strftime(h.until, '%Y-%m-%d %H:%M:%S') AS name_to
FROM l LEFT JOIN h ON h.appid = l.appid AND h.t <= l.t AND (h.until IS NULL OR l.t < h.until)
"""
