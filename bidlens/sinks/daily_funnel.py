"""A stored daily region funnel that grows load by load and only rewrites the days with new events.

Under the store's folder lie

- ``parts/load=<name>/run=<attempt>/day=<day>``: each load's own small contribution to every day it has events of,
- ``funnel/version=<n>/run=<attempt>/day=<day>``: the funnel of the days that the n-th load touched, over all loads so far.

A day's funnel is that of its newest version, so other days' files stay as they are. Everything is written to new folders, and
readers only take complete ones. A load that failed midway is repeated under the same name: its contribution counts once, whichever
step it had reached. One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.dates import request_day
from bidlens.operators import funnel
from bidlens.session import complete_runs, list_folder

KEYS = ["day", "provincename", "cityname"]
_KEY_TYPES = "provincename string, cityname string, " + ", ".join(f"{m} bigint" for m in funnel.COUNT_METRICS)
PART_TYPES = _KEY_TYPES + "".join(f", {m}_exact decimal(38,6), {m}_oversized double" for m in funnel.MONEY_METRICS) + ", day string"
FUNNEL_TYPES = _KEY_TYPES + "".join(f", {m} double" for m in funnel.MONEY_METRICS) + ", day string"


def _write(rows: DataFrame, folder: str) -> str:
    run = f"{folder}/run={uuid.uuid4().hex[:12]}"
    rows.write.partitionBy("day").parquet(run)
    return run


def _read(spark: SparkSession, folders: list[str], base: str, types: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], types)
    return spark.read.schema(types).option("basePath", base).parquet(*folders)


def _day_folders(spark: SparkSession, run: str) -> dict[str, str]:
    return {name: path for name, path, is_folder in list_folder(spark, run) if is_folder and name.startswith("day=")}


def add_load(events: DataFrame, store: str, load: str) -> None:
    """Adds the events of one load to the funnel stored under ``store``.

    ``load`` names the load, in letters, digits, ``-`` and ``_``. Repeating one that was added already changes nothing.
    """
    spark = events.sparkSession
    if load not in complete_runs(spark, f"{store}/parts"):
        _write(funnel.funnel_parts(events, [request_day("requestdate").alias("day"), *KEYS[1:]]), f"{store}/parts/load={load}")
    parts = complete_runs(spark, f"{store}/parts")
    touched = _day_folders(spark, parts[load])
    # Only the touched days' folders are read, whatever the number of other days.
    folders = [path for run in parts.values() for day, path in _day_folders(spark, run).items() if day in touched]
    total = funnel.funnel_of_parts(_read(spark, folders, f"{store}/parts", PART_TYPES), KEYS)
    versions = complete_runs(spark, f"{store}/funnel")
    _write(total, f"{store}/funnel/version={max(map(int, versions), default=0) + 1}")


def stored_funnel(spark: SparkSession, store: str) -> DataFrame:
    """The stored funnel over all loads so far: ``day, provincename, cityname`` and the nine metrics."""
    newest: dict[str, str] = {}
    for _, run in sorted(complete_runs(spark, f"{store}/funnel").items(), key=lambda v: int(v[0])):
        newest |= _day_folders(spark, run)
    return _read(spark, list(newest.values()), f"{store}/funnel", FUNNEL_TYPES).select(*KEYS, *funnel.METRICS)
