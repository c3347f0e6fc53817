"""Document fingerprints from spot signatures.

A signature is a chain of content words that follows a common word. Common words are spread over natural
prose and rare in menus and lists, so most signatures sit in the text proper. Where no common word
is near, every word starts one; that depends on the words just before only, so edits elsewhere change nothing. The set of a
document's signatures is its fingerprint; two fingerprints are alike as their sets are (Jaccard).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.llm import tables

#: Common words of English, French, German and Spanish that start a signature.
ANCHORS = frozenset(
    "the a an and of to in is was be it that for on with as are this by from or "
    "le la les un une des du et est dans que qui pour sur avec au "
    "der die das ein eine und ist von zu im mit den auf für "
    "el los las una en y de es por con para del se".split()
)
CHAIN = 3
#: After so many words without an anchor, and ahead of the first one, every word starts a signature.
REACH = 10
WORD = re.compile(r"\w+")
#: Documents sorted together; also the bound on what one task holds of a run of ids.
DOCS_PER_RANGE = 2048
RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def signatures(text: str, anchors: frozenset[str] = ANCHORS, chain: int = CHAIN) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the text's spot signatures.

    In a text of anchors only, every word starts one. A chain that meets the end of the text is cut short, so any
    text with a word has a signature.
    """
    words = WORD.findall(text.lower())
    found, content, starts = set(), [], []
    since = REACH
    for w in words:
        if w in anchors:
            starts.append(len(content))
            since = 0
        else:
            if since >= REACH:
                starts.append(len(content))
            content.append(w)
            since += 1
    if not content:
        content, starts = words, range(len(words))
    for at in starts:
        if link := " ".join(content[at : at + chain]):
            found.add(xxhash.xxh32_intdigest(link))
    return np.array(sorted(found), dtype=np.uint32)


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted signature sets; two empty ones are alike.

    Sets whose lengths alone keep them below ``least`` are not compared and give 0.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def as_text(found: np.ndarray) -> str:
    """The fingerprint as text: eight hexadecimal digits for each signature."""
    return found.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), dtype=">u4").astype(np.uint32)


def with_fingerprint(docs: DataFrame, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text``; NULL and texts without a word have an empty one."""

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda t: as_text(signatures(t)))

    return docs.withColumn(name, fingerprint("text"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with ``next_text``: the text of the next higher id, after the last that of the first.

    NULL texts count as empty, NULL ids come first, and rows with one id are ordered by text. Ids are cut into ranges of equal
    counts, so each text is shuffled once, to the rows beside it; only the first text of each range
    crosses to the range before.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = docs.count() // DOCS_PER_RANGE + 1
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0] or []))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(np.array(cuts, dtype=np.int64), ids.fillna(0).astype("int64"), side="right")))

    placed = docs.withColumn("range", range_of("doc_id"))
    heads = placed.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "text")).alias("head"))
    in_order = Window.orderBy("range")
    first = F.first("head.text").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = tables.stored(heads.select("range", F.coalesce(F.lead("head.text").over(in_order), first).alias("after")), "range-heads")
    in_range = Window.partitionBy("range").orderBy("doc_id", "text")
    return (
        placed.withColumn("beside", F.lead("text").over(in_range))
        .join(heads, "range")
        .select("doc_id", "text", F.coalesce("beside", "after").alias("next_text"))
    )


def edit_resistance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the fingerprint of each document survives when its second half is replaced.

    The last half of the characters gives way to the first ones of the next document. Returned
    with both fingerprints are their likeness and the likeness to the next document's.
    """

    @F.pandas_udf(RESULT)
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        for texts, following in batches:
            known = {}

            def of(text):
                if text not in known:
                    known[text] = signatures(text)
                return known[text]

            rows = []
            for text, after in zip(texts, following):
                half = len(text) // 2
                edited = text[: len(text) - half] + after[:half]
                own, changed = of(text), signatures(edited)
                digest = sha256(edited.encode("utf-8", "replace")).hexdigest()
                rows.append((len(text), digest, as_text(own), as_text(changed), likeness(own, changed), likeness(own, of(after))))
            yield pd.DataFrame(rows, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    docs = tables.read(spark, tables_dir, "documents")
    return with_next_text(docs).select("doc_id", compare("text", "next_text").alias("result")).select("doc_id", "result.*")
