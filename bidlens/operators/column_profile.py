"""What is in each column of a table: missing, blank and broken values, distinct values and the most frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions.text import is_blank

#: Longer values are counted by their digest.
LONGEST = 64


def _text(field: T.StructField) -> Column:
    """The value as text, the same for equal values only: NaN is one value, and so are 0.0 and -0.0."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(value == 0, "0.0").otherwise(value.cast("string"))
    text = value.cast("string")
    return F.when((F.length(text) > LONGEST) & ~is_blank(text), F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text)


def column_profile(table: DataFrame) -> DataFrame:
    """``column_name, position, nulls, blanks, nans, distinct_values, top_rows`` for every column, also of an empty table.

    All columns are counted in one pass: each value once per row with its column's number, added up in every task before the shuffle.
    """
    fields = table.schema.fields
    of_type = lambda *types: [i for i, f in enumerate(fields, 1) if isinstance(f.dataType, types)]
    values = table.select(F.posexplode(F.array(*map(_text, fields))).alias("at", "value"))
    counts = values.groupBy((F.col("at") + 1).alias("position"), "value").agg(F.count("*").alias("n"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    found = counts.groupBy("position").agg(
        total(F.col("value").isNull()).alias("nulls"),
        total(F.col("position").isin(of_type(T.StringType)) & F.col("value").isNotNull() & is_blank("value")).alias("blanks"),
        total(F.col("position").isin(of_type(T.DoubleType, T.FloatType)) & (F.col("value") == "NaN")).alias("nans"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("top_rows"),
    )
    names = table.sparkSession.createDataFrame([(f.name, i) for i, f in enumerate(fields, 1)], "column_name string, position int")
    return names.join(found, "position", "left").na.fill(0).select("column_name", "position", "nulls", "blanks", "nans", "distinct_values", "top_rows")
