"""Mixing sources to target weights by repeating or thinning out whole documents.

Tokens are summed per source, a target per source gives its repetition rate, and every
document is emitted floor(rate) times, plus once more when its own hash falls below the
fraction of the rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.llm import tables

#: Weights dealt in turn to the sources in order of name, NULL last.
WEIGHT_CYCLE = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0


def source_rates(sizes: DataFrame, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` and ``rate`` to rows of ``source, source_size, weight``.

    The targets split ``share`` times all sizes by weight; none exceeds ``most`` times its
    source's size, and what is cut off is shared among the others by weight. Each source
    therefore gets ``least(most * size, weight * level)`` for one common level, found from
    running sums over the sources in the order in which they fill up. A source of size 0 has
    target 0 and rate 1. Works on one row per source, not on documents.
    """
    everything = Window.partitionBy()
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(most)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = sizes.withColumn("full_at", limit / F.col("weight")).withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return leveled.withColumn("target", F.coalesce(F.least(limit, F.col("weight") * common), limit).cast("double")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    ).drop("full_at", "level")


def with_copies(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHT_CYCLE, share: float = SHARE, most: float = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size, source_size, target, copies``.

    ``copies`` is how often the mix takes the document: a function of its values and
    ``seed``, so reruns agree. NULL is a source like any other. Rows that repeat each other
    in ``doc_id`` and ``text`` share their draw. An empty table gives an empty result.
    """
    sized = docs.select("source", size.alias("size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sizes = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")))
    )
    rates = tables.stored(source_rates(sizes, share, most), "source-rates").select(F.col("source").alias("of_source"), F.struct("source_size", "target", "rate").alias("plan"))
    rate = F.col("plan.rate")
    extra = (tables.unit_hash("doc_id", "text", F.lit(seed)) < rate - F.floor(rate)).cast("int")
    mix = F.struct(F.col("own_size").alias("size"), "plan.source_size", "plan.target", (F.floor(rate) + F.col("own_extra")).cast("int").alias("copies"))
    joined = docs.withColumn("own_size", size).join(rates, F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.withColumn("own_extra", extra).withColumn("mix", mix).drop("own_size", "own_extra", "of_source", "plan")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it, sized by words."""
    mixed = with_copies(docs, tables.n_words(F.col("text")), **options)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies")))).select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, its source's words and target, and the words that the mix takes."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return with_copies(docs, tables.n_words(F.col("text"))).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies"
    )
