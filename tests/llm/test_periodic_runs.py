"""Periodic runs against a comparison of every text with itself at every distance."""

from __future__ import annotations

import hashlib
import random

import pytest

from bidlens.llm import periodic_runs

TYPES = "doc_id bigint, text string"


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i + period - start
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(count: int) -> list[str]:
    """Random words from small vocabularies, many with a periodic stretch."""
    rng = random.Random(7)
    texts = []
    for _ in range(count):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([5, 12, 40, 150, 300]))]
        start, period = rng.randrange(len(words)), rng.randint(1, max(1, len(words) // 3))
        for i in range(start, rng.randint(start, len(words))):
            words[i] = words[start + (i - start) % period]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("short_periods", [16, 1024])
def test_finds_every_run_across_tiles(spark, monkeypatch, short_periods):
    monkeypatch.setattr(periodic_runs, "SHORT_PERIODS", short_periods)
    texts = [*made_up_texts(400), "a " * 2000, "one two three " * 300, "x\ty\n" * 6]
    docs = spark.createDataFrame(list(enumerate(texts)), TYPES)
    for row in periodic_runs.without_periodic_runs(docs).collect():
        words = texts[row["doc_id"]].split()
        runs = all_runs(words)
        assert [tuple(r) for r in row["periodic"]["runs"]] == runs
        assert row["periodic"]["collapsed"] == collapsed(words, runs)


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, None, 5), (2, "", 6), (None, " a" * 20, 7), (3, "b " * 20, 8), (3, "b " * 20, 8), (3, "c d", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, Runs int").selectExpr("*", "'own' AS row", "'own' AS of_doc")
    got = sorted(((r["doc_id"], r["text"], r["Runs"], r["row"], r["of_doc"], len(r["periodic"]["runs"])) for r in periodic_runs.without_periodic_runs(docs).collect()), key=str)
    assert got == sorted(((*r, "own", "own", int(bool(r[1]) and len(r[1]) > 20)) for r in rows), key=str)
    assert periodic_runs.run_report(docs.where("false")).count() == 0


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 8 + "y " + "c " * 16 + "z"), (2, "no run here")], TYPES)
    first, second = sorted(periodic_runs.run_report(docs).collect())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 2, 1, 16, 2, 8000, sha("1,16,2\n18,16,1\n"), sha("x a b y c z"))
    assert tuple(second) == (2, 0, None, None, None, None, sha(""), sha("no run here"))


def test_each_text_is_cut_into_words_once(spark):
    docs = spark.range(30).selectExpr("id AS doc_id", "repeat('a ', int(id)) AS text")
    tiles = periodic_runs.tiles(docs)
    assert tiles._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert sorted(r["doc_id"] for r in tiles.collect()) == list(range(periodic_runs.LEAST_WORDS, 30))
