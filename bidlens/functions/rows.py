"""Expressions over whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_digest(events: DataFrame) -> Column:
    """SHA-256 of all columns by name; equal rows (NULL = NULL, NaN = NaN, -0.0 = 0.0) agree."""
    cols = []
    for field in events.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        cols.append(c.alias(field.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*cols)), 256))
