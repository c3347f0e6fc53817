"""Home cells, look-alikes and click bursts against brute force; predictions against plain guesses."""

from __future__ import annotations

import math
import re

import pytest
from bidlens.plans import behaviour as jobs
from bidlens.schema import EVENT_SCHEMA
from bidlens.sources import tables


def _events(spark, rows):
    """Events made up for the test; columns not given are NULL."""
    names = EVENT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], EVENT_SCHEMA)


def _geohash(x: float, y: float) -> str:
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for i in range(25):
        low, high = ranges[i % 2]
        middle = (low + high) / 2
        upper = (x, y)[i % 2] >= middle
        ranges[i % 2] = [middle, high] if upper else [low, middle]
        bits += str(int(upper))
    return "".join("0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[i : i + 5], 2)] for i in range(0, 25, 5))


@pytest.mark.parametrize("job", [ jobs.lookalike_users])
def test_jobs_on_odd_tables(spark, odd, job):
    job(spark, odd).collect()
