"""Report jobs that deliver their result: JSON Lines, JDBC tables and text lines.

Each job computes its report, writes it, and returns a DataFrame of what it delivered.
File outputs go to a fresh folder under the session's output root, and the returned rows are
exactly the written ones. JDBC outputs are appended to the
database configured on the session (``bidlens.jdbc.url`` and friends); when none is
configured the report is returned without being written anywhere. The JDBC jobs also
take ``url=``, ``properties=`` and ``mode=`` keyword arguments, which win over the
session settings; the save mode is ``append`` unless the caller picks another.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import funnel as fn
from bidlens.operators.app_names import with_app_name, with_stored_app_name_as_written
from bidlens.plans import reports
from bidlens.session import new_output_path, stored
from bidlens.sinks.files import write_json_single_file, write_text_and_return
from bidlens.sinks.jdbc import JDBC_URL_CONF, session_jdbc_target, write_jdbc
from bidlens.sinks.report_text import funnel_lines
from bidlens.sources import side_inputs, tables

# Relational tables the reports are appended to.
REGION_COUNT_TABLE = "rpt_pc_count"
REGION_FUNNEL_TABLE = "rpt_ll"
CARRIER_FUNNEL_TABLE = "equipment1"
NETWORK_FUNNEL_TABLE = "equipment2"
DEVICE_TYPE_FUNNEL_TABLE = "equipment3"
OS_FUNNEL_TABLE = "equipment4"

REGION_COUNT_SCHEMA = "provincename string, cityname string, cts bigint"


def _deliver_jdbc(
    spark: SparkSession,
    report: DataFrame,
    table: str,
    url: str | None = None,
    properties: dict | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Append (or write with ``mode``) the report to ``table``; session settings fill the gaps."""
    target = session_jdbc_target(spark)
    if url is None and target is not None:
        url, session_props, session_mode = target
        properties = properties if properties is not None else session_props
        mode = mode or session_mode
    if url is None:
        warnings.warn(f"no database is set ({JDBC_URL_CONF}): {table} is returned but not written", stacklevel=3)
        return report
    report = stored(report, table)
    write_jdbc(report, url, table, properties or {}, mode or "append")
    return report


def _deliver_text(spark: SparkSession, lines: DataFrame, name: str, target: str | None) -> DataFrame:
    return write_text_and_return(lines, target or new_output_path(spark, name))


def region_count_json(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Events per province and city, written as one JSON Lines file and read back."""
    counts = reports.count_by_region(tables.bid_log(spark, tables_dir))
    path = target or new_output_path(spark, "region_count_json")
    write_json_single_file(counts, path)
    return spark.read.schema(REGION_COUNT_SCHEMA).json(path)


REGION_COUNT_JSON_SQL = reports.REGION_COUNT_SQL


def region_count_jdbc(
    spark: SparkSession,
    tables_dir: str,
    *,
    url: str | None = None,
    properties: dict | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Events per province and city, appended to ``rpt_pc_count``."""
    counts = reports.count_by_region(tables.bid_log(spark, tables_dir))
    return _deliver_jdbc(spark, counts, REGION_COUNT_TABLE, url, properties, mode)


REGION_COUNT_JDBC_SQL = reports.REGION_COUNT_SQL


def region_funnel_jdbc(
    spark: SparkSession,
    tables_dir: str,
    *,
    url: str | None = None,
    properties: dict | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Standard funnel per province and city, appended to ``rpt_ll``."""
    report = reports.funnel_by_region(spark, tables_dir)
    return _deliver_jdbc(spark, report, REGION_FUNNEL_TABLE, url, properties, mode)


def carrier_funnel_jdbc(
    spark: SparkSession,
    tables_dir: str,
    *,
    url: str | None = None,
    properties: dict | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Standard funnel per carrier, appended to ``equipment1``."""
    report = reports.funnel_by_carrier(spark, tables_dir)
    return _deliver_jdbc(spark, report, CARRIER_FUNNEL_TABLE, url, properties, mode)


def network_funnel_jdbc(
    spark: SparkSession,
    tables_dir: str,
    *,
    url: str | None = None,
    properties: dict | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Standard funnel per network type, appended to ``equipment2``."""
    report = reports.funnel_by_network(spark, tables_dir)
    return _deliver_jdbc(spark, report, NETWORK_FUNNEL_TABLE, url, properties, mode)


def device_type_funnel_jdbc(
    spark: SparkSession,
    tables_dir: str,
    *,
    url: str | None = None,
    properties: dict | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Standard funnel per device type, appended to ``equipment3``."""
    report = reports.funnel_by_device_type(spark, tables_dir)
    return _deliver_jdbc(spark, report, DEVICE_TYPE_FUNNEL_TABLE, url, properties, mode)


def os_funnel_jdbc(
    spark: SparkSession,
    tables_dir: str,
    *,
    url: str | None = None,
    properties: dict | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Standard funnel per operating-system code, appended to ``equipment4``."""
    report = reports.funnel_by_os(spark, tables_dir)
    return _deliver_jdbc(spark, report, OS_FUNNEL_TABLE, url, properties, mode)


def region_funnel_text(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """As-written funnel per province and city as ``province , city , m1,...,m9`` lines."""
    report = fn.funnel(tables.bid_log(spark, tables_dir), ["provincename", "cityname"], fn.AS_WRITTEN)
    lines = funnel_lines(report, ["provincename", "cityname"])
    return _deliver_text(spark, lines, "region_funnel_text", target)


def channel_funnel_text(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """As-written funnel per channel as ``channel , m1,...,m9`` lines."""
    report = fn.funnel(tables.bid_log(spark, tables_dir), ["adplatformproviderid"], fn.AS_WRITTEN)
    return _deliver_text(spark, funnel_lines(report, ["adplatformproviderid"]), "channel_funnel_text", target)


def app_funnel_text(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """As-written funnel per app name (the app report's dictionary rule) as text lines."""
    dictionary = side_inputs.app_dictionary(tables.app_dict_lines(spark, tables_dir))
    named = with_app_name(tables.bid_log(spark, tables_dir), dictionary, fn.AS_WRITTEN)
    report = fn.funnel(named, ["app_name"], fn.AS_WRITTEN)
    return _deliver_text(spark, funnel_lines(report, ["app_name"]), "app_funnel_text", target)


def app_funnel_stored_text(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """As-written funnel per app name looked up in the published store, as text lines."""
    named = with_stored_app_name_as_written(
        tables.bid_log(spark, tables_dir), tables.app_store(spark, tables_dir)
    )
    report = fn.funnel(named, ["app_name"], fn.AS_WRITTEN)
    return _deliver_text(spark, funnel_lines(report, ["app_name"]), "app_funnel_stored_text", target)
