"""An event table laid out so that looking up one province, one app or one day reads only few of its files.

Each of these columns is divided into bands of neighbouring values with about equally many events. Events of the same three bands lie in
the same files, so the file statistics that Parquet keeps let Spark skip most files, whichever of the columns is filtered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.dates import request_day

LOOKUP_COLUMNS = ["provincename", "appid", "day"]
#: Bands per column; a lookup reads about one in so many files.
BANDS = 4


def _with_band(events: DataFrame, column: str, bands: int) -> DataFrame:
    """``events`` with the band of ``column``; NULL is in the first. A value is never divided, however frequent it is.

    Events are counted per value first; only one row for each value is put in order.
    """
    values = events.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")).where("value IS NOT NULL")
    everything = Window.partitionBy(F.lit(0))
    middle = F.sum("n").over(everything.orderBy("value")) - F.col("n") / 2
    banded = values.select("value", F.floor(middle * bands / F.sum("n").over(everything)).cast("int").alias(f"{column}_band"))
    joined = events.join(banded, F.col(column) == F.col("value"), "left").drop("value")
    return joined.withColumn(f"{column}_band", F.coalesce(f"{column}_band", F.lit(0)))


def _contents(events: DataFrame) -> tuple:
    """The number of rows and the sum of their hashes: equal for the same rows in any order."""
    return tuple(events.agg(F.count("*"), F.sum(F.xxhash64(*sorted(events.columns)).cast("decimal(38,0)"))).first())


def write_clustered(events: DataFrame, path: str, bands: int = BANDS) -> None:
    """Writes all ``events`` and their ``day`` to the new folder ``path`` and checks that it holds the same rows.

    Large groups of bands are divided among several tasks and files.
    """
    dated = events.withColumn("day", request_day("requestdate"))
    banded = reduce(lambda df, c: _with_band(df, c, bands), LOOKUP_COLUMNS, dated)
    place = [f"{c}_band" for c in LOOKUP_COLUMNS]
    banded.hint("rebalance", *place).sortWithinPartitions(*place, *LOOKUP_COLUMNS).write.partitionBy(*place).parquet(path)
    if _contents(read_clustered(events.sparkSession, path).drop("day")) != _contents(events):
        raise RuntimeError(f"the table in {path} doesn't hold the events it was written from")


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The events in ``path`` and their ``day``."""
    return spark.read.parquet(path).drop(*[f"{c}_band" for c in LOOKUP_COLUMNS])


def lookup_costs(events: DataFrame, path: str) -> DataFrame:
    """``filter_column, value, matching_rows, files, files_to_read``: how many files of the table in ``path`` may hold each value.

    A file may hold a value between its smallest and largest one. These files are those that begin at the value or before, less those that
    end before it, so one pass over values and file limits in order counts them.
    """
    spark = events.sparkSession
    limits = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file"))
    limits = limits.agg(*[f(c).alias(f"{name}_{c}") for c in LOOKUP_COLUMNS for name, f in (("low", F.min), ("high", F.max))])
    # At the same value, a file that begins counts already and one that ends still counts.
    marks = lambda c: F.array(
        F.struct(F.lit(c).alias("filter_column"), F.col(f"low_{c}").alias("value"), F.lit(0).alias("turn"), F.lit(1).alias("change")),
        F.struct(F.lit(c).alias("filter_column"), F.col(f"high_{c}").alias("value"), F.lit(2).alias("turn"), F.lit(-1).alias("change")),
    )
    changes = limits.select(F.inline(F.concat(*map(marks, LOOKUP_COLUMNS)))).where("value IS NOT NULL")
    dated = events.withColumn("day", request_day("requestdate"))
    values = dated.select(F.inline(F.array(*[F.struct(F.lit(c).alias("filter_column"), F.col(c).alias("value")) for c in LOOKUP_COLUMNS])))
    values = values.where("value IS NOT NULL").groupBy("filter_column", "value").agg(F.count("*").alias("matching_rows"))
    rows = changes.unionByName(values.withColumns({"turn": F.lit(1), "change": F.lit(0)}), allowMissingColumns=True)
    so_far = Window.partitionBy("filter_column").orderBy("value", "turn").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("files_to_read", F.sum("change").over(so_far)).where("turn = 1")
    return counted.select("filter_column", "value", "matching_rows", F.lit(limits.count()).cast("long").alias("files"), "files_to_read")
