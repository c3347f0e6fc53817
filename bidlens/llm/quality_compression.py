"""A text-quality score from compression.

Two zstandard dictionaries are built from well and badly rated texts. A text that the first
one compresses better than the second resembles the good texts; the difference of the two sizes, relative to
their mean, and that mean relative to the text's own size are turned into a probability by a
logistic curve fitted to labelled texts that no dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import labelled, tables

#: Texts per label from which the scorer is fitted at most, give or take the spread of a hash sample.
SAMPLE_PER_LABEL = 3000
FOLDS, HELD_OUT = 3, 1
#: Texts are compressed in blocks of so many bytes, so the dictionary counts throughout a long text.
BLOCK_BYTES = 512
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


@dataclass(frozen=True)
class CompressionScorer:
    """Dictionary contents and the weights of the logistic curve; small enough to send with every task."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
            )
            for d in (self.good, self.bad)
        ]

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text: 1, the relative size difference, the compressed share of the text, and their product."""
        with_good, with_bad = self._compressors()
        rows = np.empty((len(texts), 4))
        for i, text in enumerate(texts):
            blocks = _blocks(text)
            good = sum(len(with_good.compress(b)) for b in blocks)
            bad = sum(len(with_bad.compress(b)) for b in blocks)
            difference = 2 * (bad - good) / max(1, bad + good)
            share = (bad + good) / (2 * sum(map(len, blocks)) + 1)
            rows[i] = 1, difference, share, difference * share
        return rows

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -30, 30)))


def logistic_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 25) -> tuple[float, ...]:
    """Newton's method for ridge-regularised logistic regression."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - ridge * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return tuple(float(w) for w in weights)


def _dictionary(texts: list[str]) -> bytes:
    samples = [b for text in texts for b in _blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves as content
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


def fit(sample: list[tuple[str, int]]) -> CompressionScorer:
    """Fit on ``(text, label)`` pairs: half of each label for its dictionary, the rest for the curve.

    Without texts of both labels every text scores 0.5.
    """
    texts = {label: [t for t, y in sample if y == label] for label in (0, 1)}
    if min(len(t) for t in texts.values()) < 2:
        return CompressionScorer(b"\n" * 8, b"\n" * 8, (0.0,) * 4)
    scorer = CompressionScorer(_dictionary(texts[1][::2]), _dictionary(texts[0][::2]))
    rest = texts[1][1::2] + texts[0][1::2]
    truth = np.repeat([1.0, 0.0], [len(texts[1][1::2]), len(texts[0][1::2])])
    return CompressionScorer(scorer.good, scorer.bad, logistic_weights(scorer.features(rest), truth))


def with_quality(docs: DataFrame, scorer: CompressionScorer, name: str = "score") -> DataFrame:
    """``docs`` with the probability that the text is good; NULL and empty texts score like each other."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(scorer.scores(texts.fillna("").tolist()))

    return docs.withColumn(name, score("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every stored document, fitted on labelled documents outside the held-out third."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    rows = labelled.training_rows(tables.read(spark, tables_dir, "labels"), "quality", FOLDS, HELD_OUT)
    scorer = fit(labelled.sample_texts(docs, rows, SAMPLE_PER_LABEL))
    return with_quality(docs, scorer).select(
        "doc_id", labelled.is_held_out(FOLDS, HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
