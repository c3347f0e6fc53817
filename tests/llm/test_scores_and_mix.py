"""Held-out accuracy of the scorers, text statistics by brute force, and the source mix."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bidlens.llm import labelled, mixing, quality_compression, quality_rules, tables, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _statistics(text):
    words = WORDS.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_a_plain_count(spark):
    texts = [None, "", " \n", "a b c d", "a b c d e a b c d e", "x " * 300, "l\nl\n\nl #$é", "  　x", "a b c d e f a b c d e g b c d e f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("mine"))
    got = quality_rules.text_statistics(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {i: _statistics(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize(
    "job,label,least",
    [(quality_compression.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.95)],
    ids=["quality", "toxicity"],
)
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.01"
    truth = tables.read(spark, folder, "labels").select("doc_id", label)
    rows = job(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 50 and sum(r.predicted == r[label] for r in rows) / len(rows) >= least
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxic_sentences_are_found():
    # Insults made up for the test.
    sample = [(f"fine day number {i}. you are a nasty fool. good bye", 1) for i in range(20)] + [(f"fine day number {i}. good bye", 0) for i in range(40)]
    scorer = toxicity.fit(sample)
    text = "good bye. what a nasty fool! fine day"
    score, found = scorer.score(text)
    assert score >= 0.5 and [text[s:e].strip() for s, e, _ in found] == ["what a nasty fool"]
    assert scorer.score("") == (0.0, []) and scorer.score("fine day")[0] < 0.5


def test_length_alone_is_not_toxic(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = tables.read(spark, folder, "documents").where("text IS NOT NULL"), tables.read(spark, folder, "labels")
    scorer = toxicity.fit_on_labels(docs, labels)
    texts = {y: [r.text for r in docs.join(labels.where(F.col("toxic") == y), "doc_id").select("text").collect()] for y in (0, 1)}
    harmless = "\n".join(texts[0] * 5)
    worst = max(texts[1], key=lambda t: scorer.score(t)[0])
    assert scorer.score(harmless)[0] < 0.5 <= scorer.score(f"{harmless}\n{worst}")[0]


def test_scorers_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None), (2, 7)], "doc_id long, toxic int")
    rows = labelled.training_rows(labels, "toxic", 5, 0)
    assert labelled.sample_texts(docs, rows, 10) == []
    assert all(r.toxicity.score < 0.01 for r in toxicity.with_toxicity(docs, toxicity.fit([])).collect())
    assert {r.score for r in quality_compression.with_quality(docs, quality_compression.fit([])).collect()} == {0.5}


def test_rules_reject_what_labels_reject(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = quality_rules.document_quality_rules(spark, folder).join(tables.read(spark, folder, "labels"), "doc_id").where("NOT base_failed").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) / len(rows) >= 0.97
    assert quality_rules.learn_rules(quality_rules.text_statistics(spark.createDataFrame([], "text string, quality int"))) == []


def _targets(sizes, weights, share, most):
    """Shares the total by weight, caps, and deals out the excess again until none is above its cap."""
    target, free, left = {}, dict(weights), share * sum(sizes.values())
    while free:
        level = left / sum(free.values())
        full = [s for s in free if free[s] * level > most * sizes[s]]
        if not full:
            return target | {s: w * level for s, w in free.items()}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
            del free[s]
    return target


def test_targets_and_copies(spark):
    sizes = {"a": 100, "b": 40, "c": 3000, "d": 900, None: 1200}
    docs = spark.createDataFrame([(i, "w " * (n // 20), s, "x") for s, n in sizes.items() for i in range(20)], "doc_id long, text string, source string, mix string")
    rows = mixing.with_copies(docs.drop("mix"), tables.n_words(F.col("text"))).collect()
    want = _targets(sizes, dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1])), 1.5, 2.0)
    assert {r.source: round(r.mix.target, 6) for r in rows} == {s: round(t, 6) for s, t in want.items()}
    assert all(0 <= r.mix.copies <= 2 for r in rows)
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.mix.copies
    assert taken["a"] == taken["b"] == 40
    assert mixing.mix_sources(docs).count() == sum(taken.values()) == mixing.mix_sources(docs).count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0
