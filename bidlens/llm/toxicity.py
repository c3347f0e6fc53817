"""Toxicity by multiple-instance learning: labels of whole documents teach a scorer of sentences.

A document is toxic if at least one of its sentences is. Each sentence gets a probability from its words and
their beginnings; a noisy-or combines them, ``1 - product(1 - p)``. The weights are fitted to
document labels only, and afterwards point out the sentences that made a document toxic.

Harmless sentences have a small chance too, and in a long text many of them would add up to a certainty. So what they
show on average is learned as well, and twice that is taken off for each sentence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import labelled, tables

#: Texts per label from which the scorer is fitted at most, give or take the spread of a hash sample.
SAMPLE_PER_LABEL = 3000
FOLDS, HELD_OUT = 5, 0
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that count as features, for stems with many endings.
STEMS = (4, 5, 6)
RESULT = "score double, toxic_sentences array<struct<start: int, end: int, score: double>>"


def features_of(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass
class SentenceScorer:
    """Weights of words and stems, the log-odds of a sentence without any of them, and what a harmless sentence adds."""

    weights: dict[str, float]
    bias: float
    background: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def _weight(self, word: str) -> float:
        if word not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = sum(self.weights.get(f, 0.0) for f in features_of(word))
        return self.known[word]

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and the span and probability of each sentence at 0.5 or more.

        Texts that show no more than harmless ones are still ranked, below 0.1.
        """
        shown, sentences, found = 0.0, 0, []
        for m in SENTENCE.finditer(text):
            odds = self.bias + sum(map(self._weight, WORD.findall(m[0].lower())))
            shown += math.log1p(math.exp(min(odds, 30.0)))
            sentences += 1
            if odds >= 0:
                found.append((m.start(), m.end(), 1 / (1 + math.exp(-odds))))
        return abs(math.expm1(-max(shown - 2 * self.background * sentences, -0.1 * math.expm1(-shown)))), found


def fit(sample: list[tuple[str, int]], most_features: int = 3000, steps: int = 300, rate: float = 0.1, ridge: float = 1e-4) -> SentenceScorer:
    """Maximise the noisy-or likelihood of ``(text, label)`` pairs by gradient ascent (Adam).

    Features are the words and stems whose share among toxic documents most exceeds that among the others.
    Without toxic texts every text scores close to 0.
    """
    truth = np.array([y for _, y in sample], dtype=float)
    if not truth.sum():
        return SentenceScorer({}, -12.0)
    seen = [Counter(), Counter()]
    for text, y in sample:
        seen[y].update({f for w in set(WORD.findall(text.lower())) for f in features_of(w)})
    n_toxic, n_clean = truth.sum(), len(truth) - truth.sum()
    odds = {f: math.log((n + 0.5) / (n_toxic + 1)) - math.log((seen[0][f] + 0.5) / (n_clean + 1)) for f, n in seen[1].items() if n >= 3}
    chosen = sorted((f for f in odds if odds[f] > 1), key=lambda f: (-odds[f] * seen[1][f], f))[:most_features]
    index = {f: i for i, f in enumerate(chosen)}

    doc_of, row, col = [], [], []
    hits_of: dict[str, list[int]] = {}
    for d, (text, _) in enumerate(sample):
        for sentence in SENTENCE.findall(text):
            hits = []
            for word in WORD.findall(sentence.lower()):
                if word not in hits_of:
                    hits_of[word] = [index[f] for f in features_of(word) if f in index]
                hits += hits_of[word]
            row += [len(doc_of)] * len(hits)
            col += hits
            doc_of.append(d)
    doc_of, row, col = (np.array(x, dtype=int) for x in (doc_of, row, col))
    theta = np.append(np.zeros(len(chosen)), -4.0)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, theta[col], len(doc_of)) + theta[-1], -30, 30)))
        clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-12)), len(truth)))
        # Slope of the log-likelihood: a toxic document pulls up the sentences that explain it.
        pull = np.where(truth == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[doc_of] * p
        slope = np.append(np.bincount(col, pull[row], len(chosen)), pull.sum()) / len(truth) - ridge * np.append(theta[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    background = -np.log1p(-np.minimum(p, 1 - 1e-12))[truth[doc_of] == 0]
    return SentenceScorer({f: float(w) for f, w in zip(chosen, theta) if abs(w) > 1e-3}, float(theta[-1]), float(background.mean()) if len(background) else 0.0)


def with_toxicity(docs: DataFrame, scorer: SentenceScorer, name: str = "toxicity") -> DataFrame:
    """``docs`` with a struct of the text's ``score`` and its ``toxic_sentences`` (character spans).

    NULL and empty texts have no sentence and score 0.
    """

    @F.pandas_udf(RESULT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [scorer.score(t) for t in texts.fillna("")]
            yield pd.DataFrame({"score": [r[0] for r in rows], "toxic_sentences": [[dict(zip(("start", "end", "score"), s)) for s in r[1]] for r in rows]})

    return docs.withColumn(name, score("text"))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> SentenceScorer:
    """A scorer fitted on a bounded sample of the labelled documents outside the held-out fifth."""
    return fit(labelled.sample_texts(docs, labelled.training_rows(labels, "toxic", FOLDS, HELD_OUT), SAMPLE_PER_LABEL))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every stored document and where its toxic sentences are."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, fit_on_labels(docs, tables.read(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        labelled.is_held_out(FOLDS, HELD_OUT).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.toxic_sentences",
    )
