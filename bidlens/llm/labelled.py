"""Bounded training samples of labelled documents, for the scorers that are fitted once and applied everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm import tables


def training_rows(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """``doc_id, label`` of the labelled documents outside the held-out fold, one row each.

    Rows without ``doc_id`` or with a label other than 0 and 1 are left out. Of labels that
    disagree about a document, 1 wins.
    """
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~is_held_out(folds, held_out))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )


def is_held_out(folds: int, held_out: int):
    """Whether ``doc_id`` falls into the fold that is kept for measuring; false for NULL."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def sample_texts(docs: DataFrame, rows: DataFrame, per_label: int) -> list[tuple[str, int]]:
    """Up to about ``per_label`` texts of each label, chosen by a hash of the id, in order of id.

    The sample is small enough to broadcast its ids and to bring its texts to the driver.
    """
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, per_label / max(1, counts.get(1, 0))).otherwise(per_label / max(1, counts.get(0, 0)))
    chosen = rows.where(tables.unit_hash("doc_id") < share)
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return [(r.text, r.label) for r in sorted(texts.collect(), key=lambda r: (r.doc_id, r.text))]
