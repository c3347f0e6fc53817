"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written as Parquet and
read again as the next stage's ``docs``, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import mixing, near_duplicates, packing, repeated_lines, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    scorer = toxicity.fit_on_labels(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels"))
    return toxicity.with_toxicity(docs, scorer, "toxicity").where("toxicity.score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the runs of lines that came before; ``n_chars`` follows the text."""
    return repeated_lines.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share 80% of their shingles or more."""
    return near_duplicates.one_of_each(docs, similar=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of the permitted lengths, with the documents in each."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences made from the stored documents."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
