"""Stretches of text that repeat themselves: maximal runs of words with a period, and texts without the repeats.

A text is cut into overlapping tiles, longer ones for longer periods, so no task has to hold how a whole text compares with itself.
In a tile, Z-functions at evenly spaced boundaries tell for every period how far the words on both sides agree with those one period
on. The agreeing stretches of all tiles are then joined for each document and period.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bidlens.llm import tables

#: Shortest run in words. A run also holds its period twice at least.
LEAST_WORDS = 12
#: Periods below this share the smallest tiles; above, each octave (a period up to twice that period) has its own.
SHORT_PERIODS = 1024
#: New words in a tile, in multiples of its longest period.
TILE_PERIODS = 4
#: The periods below 8 are searched together, from every third word: their runs agree with themselves over 6 words or more.
FIRST_PERIODS, FIRST_STEP = 8, 3
DOC = ["doc_id", "text_hash"]
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"

_FRAGMENT = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def z_function(items: Sequence) -> list[int]:
    """For each place, how many items from there on equal those at the beginning; 0 for the first place."""
    count = len(items)
    z, left, right = [0] * count, 0, 0
    for i in range(1, count):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < count and items[same] == items[i + same]:
            same += 1
        z[i] = same
        if i + same > right:
            left, right = i, i + same
    return z


class _Stretches:
    """Numbers for all stretches of a tile's words; equal stretches of one length have equal numbers."""

    def __init__(self, words: np.ndarray):
        powers = np.full((2, len(words)), [[_ODD], [_INVERSE]])
        powers[:, 0] = 1
        scale, self._back = np.cumprod(powers, axis=1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.view(np.uint64) * scale)])

    def of(self, length: int) -> np.ndarray:
        return (self._sums[length:] - self._sums[:-length]) * self._back[: len(self._back) - length + 1]


def _repeats_inside(z: list[int], period: int) -> bool:
    """Whether the first ``period`` items are a shorter stretch several times over."""
    return any(period % p == 0 and z[p] >= period - p for p in range(1, period // 2 + 1))


def _agreeing(words: np.ndarray, stretches: _Stretches, places: range, periods: range, step: int, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(period, start, end)`` of stretches that equal those one period on, as seen from each of ``places``.

    A stretch of ``2 * step - 1`` words holds a place whose next ``step`` words are all in it, so others need no closer look.
    ``known`` stretches of shorter periods spare that look where they explain a longer one.
    """
    if len(words) < step + periods.start or not places:
        return []
    hashes = stretches.of(step)
    at = np.arange(places.start, places.stop, places.step)
    at = at[at + periods.start < len(hashes)]
    padded = np.concatenate([hashes, np.zeros(periods.stop, np.uint64)])
    rows, columns = np.nonzero(padded[at[:, None] + np.arange(periods.start, periods.stop)] == hashes[at][:, None])
    if not len(rows):
        return []
    seen_from, distance = at[rows], columns + periods.start
    unexplained = seen_from + distance < len(hashes)
    for p, start, end in known:
        if end + p - start >= periods.start:  # a shorter one holds no place together with the words a period on
            unexplained &= (distance % p != 0) | (seen_from < start) | (seen_from + distance > end + p)
    hits: dict[int, list[int]] = {}
    for place, period in zip(seen_from[unexplained].tolist(), distance[unexplained].tolist()):
        hits.setdefault(place, []).append(period)
    found = []
    for place, its_periods in hits.items():
        forward = z_function(words[place : place + periods.stop + 2 * step].tolist())
        before = words[max(place - step, 0) : place][::-1].tolist()
        last = min(place + periods.stop - 1, len(words))
        backward = z_function([*before, None, *words[max(place - step, 0) : last][::-1].tolist()])
        for period in its_periods:
            if not _repeats_inside(forward, period):
                found.append((period, place - backward[len(before) + last - place - period + 1], place + forward[period]))
    return found


def _joined(stretches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Stretches of the same period that touch or overlap as one."""
    found: list[tuple[int, int, int]] = []
    for period, start, end in sorted(stretches):
        if found and found[-1][0] == period and start <= found[-1][2]:
            found[-1] = (period, found[-1][1], max(end, found[-1][2]))
        else:
            found.append((period, start, end))
    return found


def tile_stretches(words: np.ndarray, first: int, new_words: int, longest: int, at_end: bool) -> list[tuple[int, int, int]]:
    """``(period, start, end)`` of the stretches that start one period ahead of an equal one, for the tile's periods below ``longest``.

    ``first`` words at the beginning are only there for context, then come ``new_words`` that no other tile looks from. Stretches too
    short for a run are left out unless they may go on in a neighbouring tile.
    """
    found: list[tuple[int, int, int]] = []
    stretches = _Stretches(words)
    low = 1 if longest <= SHORT_PERIODS else longest // 2
    whole_text = first == 0 and at_end
    while low < longest and (2 * low <= len(words) or not whole_text):
        high, step = (FIRST_PERIODS, FIRST_STEP) if low == 1 else (2 * low, low // 2)
        places = range(first, min(first + new_words, len(words)), step)
        found += _joined(_agreeing(words, stretches, places, range(low, high), step, found))
        low = high
    inside = lambda start, end: (first == 0 or start > first) and (at_end or end < first + new_words)
    return [(p, start, end) for p, start, end in found if end - start >= max(LEAST_WORDS - p, p) or not inside(start, end)]


def tiles(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, longest, start, first, new_words, at_end, words``: each text's overlapping tiles, for all periods that fit twice.

    Words are 64-bit hashes. Tile length grows with its longest period, so the tiles of one octave hold each word once or twice.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(tables.WORD), F.lit(0)), lambda w: F.xxhash64(w))
    coded = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), words.alias("words"))
    octaves = F.when(F.size("words") < 2 * SHORT_PERIODS, 0).otherwise(F.floor(F.log2(F.size("words") / SHORT_PERIODS)) + 1).cast("int")
    longest = F.transform(F.sequence(F.lit(0), octaves), lambda o: (SHORT_PERIODS * F.pow(F.lit(2), o)).cast("int"))

    def of_octave(most: Column) -> Column:
        new_words = most * TILE_PERIODS
        starts = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / new_words).cast("int"))

        def tile(i: Column) -> Column:
            start = i * new_words
            first = F.least(start, F.floor(most / 4).cast("int"))
            return F.struct(
                most.alias("longest"),
                (start - first).alias("start"),
                first.alias("first"),
                new_words.alias("new_words"),
                (start + new_words >= F.size("words")).alias("at_end"),
                F.slice("words", start - first + 1, first + new_words + most + F.floor(most / 2).cast("int")).alias("words"),
            )

        return F.transform(starts, tile)

    # As a filter, the condition would move below the words and cut and hash every text a second time.
    return coded.select(*DOC, F.inline(F.when(F.size("words") >= LEAST_WORDS, F.flatten(F.transform(longest, of_octave)))))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("words")
        values, ends = words.values.to_numpy(), words.offsets.to_numpy()
        rows = batch.drop_columns(["words"]).to_pylist()
        found = []
        for row, start, end in zip(rows, ends[:-1], ends[1:]):
            for period, a, b in tile_stretches(values[start:end], row["first"], row["new_words"], row["longest"], row["at_end"]):
                found.append({"doc_id": row["doc_id"], "text_hash": row["text_hash"], "period": period, "start": row["start"] + a, "end": row["start"] + b})
        yield pa.RecordBatch.from_pylist(found, _FRAGMENT)


def runs_of(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, runs``: the maximal runs of each text that has one, by first word, then period.

    A run has its smallest period and can't be made longer on either side. Rows that repeat each other in id and text are one document.
    """
    fragments = tiles(docs).mapInArrow(_solve, "doc_id bigint, text_hash bigint, period bigint, start bigint, end bigint")
    of_period = F.expr("max(end) OVER (PARTITION BY doc_id, text_hash, period ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    apart = fragments.withColumn("apart", F.when(F.col("start") <= of_period, 0).otherwise(1))
    numbered = apart.withColumn("number", F.expr("sum(apart) OVER (PARTITION BY doc_id, text_hash, period ORDER BY start, end ROWS UNBOUNDED PRECEDING)"))
    stitched = numbered.groupBy(*DOC, "period", "number").agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    runs = stitched.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), 2 * F.col("period")))
    return runs.groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


@F.pandas_udf(StringType())
def collapsed(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """Each text's words joined by one space, without those that any run repeats after its first period."""

    def collapse(text: str | None, its_runs) -> str:
        words = (text or "").encode("utf-8", "replace").split()
        if its_runs is not None and len(its_runs):
            kept = np.ones(len(words), bool)
            for run in its_runs:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        return b" ".join(words).decode()

    return pd.Series(map(collapse, texts, runs))


def without_periodic_runs(docs: DataFrame, name: str = "periodic") -> DataFrame:
    """``docs`` with a struct ``name`` of the text's ``runs`` and its ``collapsed`` text; a column of that name is replaced.

    Every row stays. NULL, empty and blank texts have no run and collapse to an empty text.
    """
    others = [F.col(f"`{c}`").alias(c) for c in docs.columns if c.lower() != name.lower()]
    rows = docs.select(F.struct(*others).alias("row"), F.col("doc_id").cast("long").alias("of_doc"), F.xxhash64("text").alias("of_text"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))
    # The texts with runs grow with the corpus, so the join sorts both sides at every size.
    joined = rows.join(runs_of(docs).hint("merge"), same, "left")
    runs = F.coalesce("runs", F.array().cast(RUNS))
    return joined.select("row.*", F.struct(runs.alias("runs"), collapsed("row.text", runs).alias("collapsed")).alias(name))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run has the smallest start, then the smallest period, among equals; ``exponent_milli`` is how often it holds its period, in thousandths.
    """
    found = without_periodic_runs(docs.select("doc_id", "text"))
    runs = F.col("periodic.runs")
    best = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), best.alias("best"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("best.less")
    exponent = F.floor(1000 * length / F.col("best.period"))
    return found.select("doc_id", "n_runs", "best.start", length.alias("length"), "best.period", exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
