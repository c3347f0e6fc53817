"""Data-quality reports that help run the ingest, dictionary and stream jobs.

* ``log_lateness_by_hour`` - how late the collectors deliver: per collector hour (from
  the ``dt=.../hr=...`` file path), how many lines arrived, how many typed events carry
  a request time of an earlier hour, and the worst delay. It sizes the lateness a
  streaming job must accept.
* ``app_name_conflicts`` - app IDs whose events spell the app name in more than one
  way, with the most common spelling; input for curating the app dictionary.
* ``app_store_publish_diff`` - what publishing the dictionary export would change in
  the published store, app by app, before it is published.
* ``event_column_profile`` - what is in each column, to notice a load with shifted,
  empty or broken fields.
* ``anonymous_event_export`` - events for partners, none traceable to fewer than ten users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.dates import is_valid_request_time
from bidlens.functions.text import not_blank
from bidlens.operators.anonymity import anonymous_events
from bidlens.operators.column_profile import column_profile
from bidlens.plans.sql_fragments import APP_DICTIONARY, USER_KEY, VALID_REQUEST_TIME
from bidlens.plans.sql_fragments import not_blank as sql_not_blank
from bidlens.schema import EVENT_SCHEMA
from bidlens.plans.sql_fragments import not_blank as sql_not_blank
from bidlens.schema import EVENT_COLUMN_NAMES, FIELD_COUNT
from bidlens.sources import raw_log, side_inputs, tables

# Collector files live under .../dt=yyyy-MM-dd/hr=HH/...
FILE_HOUR_PATTERN = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hr=([0-9]{2})"
REQUEST_DATE_FIELD = EVENT_COLUMN_NAMES.index("requestdate")


def log_lateness_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collector hour: lines, events, late and early events, invalid times, worst delay.

    An event is late when its valid request time falls in an hour before the hour of
    the file that holds it; the delay is counted in whole hours. One scan, one
    aggregation on the file hour.
    """
    lines = raw_log.with_fields(tables.log_lines(spark, tables_dir))
    file_day = F.regexp_extract("file_name", FILE_HOUR_PATTERN, 1)
    file_hr = F.regexp_extract("file_name", FILE_HOUR_PATTERN, 2)
    has_hour = file_day != ""
    request = F.get(F.col("fields"), REQUEST_DATE_FIELD)
    is_event = F.col("field_count") >= FIELD_COUNT
    valid = is_event & is_valid_request_time(request)
    delay = F.datediff(F.to_date(file_day), F.to_date(F.substring(request, 1, 10))) * 24 + (
        file_hr.cast("int") - F.substring(request, 12, 2).cast("int")
    )
    per_line = lines.select(
        F.when(has_hour, F.concat(file_day, F.lit(" "), file_hr, F.lit(":00:00"))).alias("file_hour"),
        is_event.alias("is_event"),
        valid.alias("valid"),
        F.when(valid & has_hour, delay).alias("delay"),
    )
    return per_line.groupBy("file_hour").agg(
        F.count("*").alias("lines"),
        F.count_if("is_event").alias("events"),
        F.count_if(F.col("delay") > 0).alias("late_events"),
        F.count_if(F.col("delay") < 0).alias("early_events"),
        F.count_if(F.col("is_event") & ~F.col("valid")).alias("invalid_times"),
        F.max(F.when(F.col("delay") > 0, F.col("delay"))).alias("max_delay_hours"),
    )


_FILE_HOUR_SQL = (
    f"CASE WHEN regexp_extract(file_name, '{FILE_HOUR_PATTERN}', 1) <> '' THEN "
    f"regexp_extract(file_name, '{FILE_HOUR_PATTERN}', 1) || ' ' || "
    f"regexp_extract(file_name, '{FILE_HOUR_PATTERN}', 2) || ':00:00' END"
)

LOG_LATENESS_BY_HOUR_SQL = f"""
WITH l AS (
  SELECT {_FILE_HOUR_SQL} AS file_hour,
    len(string_split(value, ',')) >= 85 AS is_event,
    split_part(value, ',', {REQUEST_DATE_FIELD + 1}) AS requestdate
  FROM log_lines
), v AS (
  SELECT file_hour, is_event, is_event AND {VALID_REQUEST_TIME} AS valid, requestdate FROM l
), d AS (
  SELECT *, CASE WHEN valid AND file_hour IS NOT NULL THEN
      date_diff('hour', strptime(substr(requestdate, 1, 13), '%Y-%m-%d %H'),
                strptime(substr(file_hour, 1, 13), '%Y-%m-%d %H')) END AS delay
  FROM v
)
SELECT file_hour, CAST(count(*) AS BIGINT) AS lines,
  CAST(count_if(is_event) AS BIGINT) AS events,
  CAST(count_if(coalesce(delay > 0, false)) AS BIGINT) AS late_events,
  CAST(count_if(coalesce(delay < 0, false)) AS BIGINT) AS early_events,
  CAST(count_if(is_event AND NOT valid) AS BIGINT) AS invalid_times,
  CAST(max(CASE WHEN delay > 0 THEN delay END) AS INTEGER) AS max_delay_hours
FROM d GROUP BY file_hour
"""


def app_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App IDs with more than one non-blank ``appname`` spelling.

    ``(appid, name_variants, events, most_common_name)``: events counts the rows with a
    non-blank name; the most common spelling wins, ties by name in code-point order.
    Names are counted per ``(appid, appname)`` first, so a hot app costs one row per
    spelling and task.
    """
    events = tables.bid_log(spark, tables_dir).where(not_blank("appname") & not_blank("appid"))
    per_name = events.groupBy("appid", "appname").agg(F.count("*").alias("n"))
    ranked = per_name.withColumn(
        "r", F.row_number().over(Window.partitionBy("appid").orderBy(F.col("n").desc(), F.col("appname")))
    )
    return (
        ranked.groupBy("appid")
        .agg(
            F.count("*").alias("name_variants"),
            F.sum("n").cast("bigint").alias("events"),
            F.max_by("appname", -F.col("r")).alias("most_common_name"),
        )
        .where(F.col("name_variants") > 1)
    )


APP_NAME_CONFLICTS_SQL = f"""
WITH c AS (
  SELECT appid, appname, count(*) AS n FROM bid_log
  WHERE {sql_not_blank("appname")} AND {sql_not_blank("appid")}
  GROUP BY appid, appname
), r AS (
  SELECT *, row_number() OVER (PARTITION BY appid ORDER BY n DESC, appname) AS r FROM c
)
SELECT appid, CAST(count(*) AS BIGINT) AS name_variants, CAST(sum(n) AS BIGINT) AS events,
  max(CASE WHEN r = 1 THEN appname END) AS most_common_name
FROM r GROUP BY appid HAVING count(*) > 1
"""


def app_store_publish_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app ID in the export or the store: ``added``, ``renamed``, ``unchanged`` or ``kept``.

    ``kept`` apps are in the store only and survive a publish. Old and new names are
    given where they exist.
    """
    dictionary = side_inputs.app_dictionary(tables.app_dict_lines(spark, tables_dir))
    store = tables.app_store(spark, tables_dir).select("appid", F.col("app_name").alias("old_name"))
    merged = store.join(dictionary.withColumnRenamed("dict_name", "new_name"), "appid", "full_outer")
    in_old, in_new = F.col("old_name").isNotNull(), F.col("new_name").isNotNull()
    change = (
        F.when(in_old & in_new & (F.col("old_name") == F.col("new_name")), F.lit("unchanged"))
        .when(in_old & in_new, F.lit("renamed"))
        .when(in_new, F.lit("added"))
        .otherwise(F.lit("kept"))
    )
    return merged.select("appid", change.alias("change"), "old_name", "new_name")


APP_STORE_PUBLISH_DIFF_SQL = f"""
SELECT coalesce(s.appid, d.appid) AS appid,
  CASE WHEN s.appid IS NOT NULL AND d.appid IS NOT NULL AND s.app_name = d.dict_name THEN 'unchanged'
       WHEN s.appid IS NOT NULL AND d.appid IS NOT NULL THEN 'renamed'
       WHEN d.appid IS NOT NULL THEN 'added' ELSE 'kept' END AS change,
  s.app_name AS old_name, d.dict_name AS new_name
FROM app_store s FULL OUTER JOIN ({APP_DICTIONARY}) d ON s.appid = d.appid
"""


def event_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the event table: missing, blank and broken values, distinct values and the most frequent one, to notice a bad load."""
    return column_profile(tables.bid_log(spark, tables_dir))


def _column_sql(position: int, name: str, kind: str) -> str:
    blanks = f"count_if({name} IS NOT NULL AND NOT {sql_not_blank(name)})" if kind == "string" else "0"
    value = f"CASE WHEN {name} = 0 THEN 0 ELSE {name} END" if kind == "double" else name
    return (
        f"SELECT '{name}' AS column_name, {position} AS position, count_if({name} IS NULL) AS nulls, {blanks} AS blanks, "
        f"{f'count_if(isnan({name}))' if kind == 'double' else '0'} AS nans, count(DISTINCT {value}) AS distinct_values, "
        f"(SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM bid_log WHERE {name} IS NOT NULL GROUP BY {value})) AS top_rows FROM bid_log"
    )


EVENT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_sql(i, field.name, field.dataType.typeName()) for i, field in enumerate(EVENT_SCHEMA.fields, 1)
)


def anonymous_event_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events that can be shared with partners, since every combination of their day, place and device comes from ten users or more."""
    return anonymous_events(tables.bid_log(spark, tables_dir))


ANONYMOUS_EVENT_EXPORT_SQL = f"""
WITH a AS (
  SELECT CASE WHEN {VALID_REQUEST_TIME} THEN substr(requestdate, 1, 10) END AS day, provincename AS p, cityname AS c, client, devicetype,
    adplatformproviderid, requestmode, processnode, iseffective, isbilling, isbid, iswin, {USER_KEY} AS k
  FROM bid_log
),
n1 AS (SELECT *, count(DISTINCT k) OVER (PARTITION BY day, p, c, client, devicetype) >= 10 AS safe FROM a),
n2 AS (SELECT * EXCLUDE (safe, c), '*' AS c, count(DISTINCT k) OVER (PARTITION BY day, p, client, devicetype) >= 10 AS safe FROM n1 WHERE NOT safe),
n3 AS (SELECT * EXCLUDE (safe, p), '*' AS p, count(DISTINCT k) OVER (PARTITION BY day, client, devicetype) >= 10 AS safe FROM n2 WHERE NOT safe)
SELECT day, p AS provincename, c AS cityname, client, devicetype, adplatformproviderid, requestmode, processnode, iseffective, isbilling, isbid, iswin
FROM (SELECT * FROM n1 WHERE safe UNION ALL BY NAME SELECT * FROM n2 WHERE safe UNION ALL BY NAME SELECT * FROM n3 WHERE safe)
"""
