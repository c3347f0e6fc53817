"""Removing runs of lines that an earlier document, or an earlier part of the same one, already has.

At every line starts a stretch, the fewest following lines with ``RUN_WORDS`` words, and at every line ends
one. A stretch that occurs earlier, line for line, is deleted. Every longer run that occurs earlier
consists of such stretches, so it goes as a whole, while a line beside it stays unless it
continues the run in an earlier place too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.llm import tables

#: Shortest repeated run that is removed.
RUN_WORDS = 24
DOC = ["doc_id", "text_hash"]


def _place(*more: str) -> Column:
    """Reading order: by ``doc_id`` with NULL last, then text, then line."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), *DOC, *more)


def worded_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line, hash, words, before`` for each line with a word.

    ``before`` counts the words of the document ahead of the line. Rows that repeat each other in id and
    text are one document.
    """
    line = lambda text, i: F.struct(i.alias("line"), F.xxhash64(text).alias("hash"), tables.n_words(text).alias("words"))
    split = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(F.split("text", "\n"), line).alias("lines"))
    ahead = Window.partitionBy(*DOC).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return (
        split.dropDuplicates(DOC)
        .select(*DOC, F.inline(F.filter("lines", lambda x: x["words"] > 0)))
        .withColumn("before", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
    )


def stretches(lines: DataFrame, run_words: int) -> DataFrame:
    """``doc_id, text_hash, line, end, first_rank, last_rank, key``: the shortest stretches of ``run_words`` words from and up to each line.

    ``key`` is a hash of the lines in it; ranks count the document's lines with words.
    """
    in_doc = Window.partitionBy(*DOC)
    after = in_doc.orderBy("before").rangeBetween(0, run_words - 1)
    ahead = in_doc.orderBy("upto").rangeBetween(1 - run_words, 0)
    part = lambda over: F.struct(
        F.min("line").over(over).alias("line"),
        F.max("line").over(over).alias("end"),
        F.min("rank").over(over).alias("first_rank"),
        F.max("rank").over(over).alias("last_rank"),
        F.xxhash64(F.collect_list("hash").over(over)).alias("key"),
    )
    ranked = lines.withColumn("upto", F.col("before") + F.col("words")).withColumn("rank", F.row_number().over(in_doc.orderBy("before")))
    total = F.sum("words").over(ahead)
    from_line = F.when(F.sum("words").over(after) >= run_words, part(after))
    # Without its last line a stretch up to here is mostly too short; then it is also the stretch from its first line.
    up_to_line = F.when(total - F.col("words") >= run_words, part(ahead))
    return ranked.select(*DOC, F.array_compact(F.array(from_line, up_to_line)).alias("found")).select(*DOC, F.inline("found"))


def _repeats(places: DataFrame, key: str, name: str) -> DataFrame:
    """The rows of ``places`` whose ``key`` occurs earlier.

    First places are pre-aggregated and stored, so a key with many rows is joined in split parts.
    """
    first = places.groupBy(key).agg(F.min(_place("line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return places.join(tables.stored(first, name), key).where(_place("line") > F.col("first")).drop("first")


def repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id, text_hash, runs``: per document the first and last line of each run to delete."""
    repeats = _repeats(tables.stored(stretches(worded_lines(docs), run_words), "stretches"), "key", "first-stretches")
    in_doc = Window.partitionBy(*DOC).orderBy("first_rank", "last_rank")
    reached = F.max("last_rank").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first_rank") <= reached + 1, 0).otherwise(1)
    return (
        repeats.withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*DOC, "run")
        .agg(F.min("line").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )


def without_repeated_lines(docs: DataFrame, **limits: int) -> DataFrame:
    """``docs`` with repeated runs cut from ``text``, and their lines in a new column ``removed_runs``.

    The first occurrence stays, in order of ``doc_id``. No row is dropped: a document whose every line came
    earlier keeps an empty text. NULL stays NULL, and other columns stay as they are.
    """
    runs = tables.stored(repeated_runs(docs, **limits), "repeated-runs").select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), F.col("runs").alias("removed_runs"))
    lines = F.split("text", "\n")
    cut = F.flatten(F.transform("removed_runs", lambda r: F.sequence(r["start"], r["end"])))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
    kept = F.get(F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(left, lambda i: F.get(all_lines, i)), "\n")), F.lit(0))
    text = F.when(F.col("removed_runs").isNull(), F.col("text")).otherwise(F.when(F.rlike(kept, F.lit(tables.WORD)), kept).otherwise(""))
    others = [F.col(f"`{c}`") if c != "text" else text.alias("text") for c in docs.columns if c != "removed_runs"]
    hashed = docs.drop("removed_runs").withColumn("own_hash", F.xxhash64("text"))
    # Cut documents have no bound in number, so the join sorts both sides at every size instead of broadcasting a few.
    return hashed.join(runs.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("own_hash") == F.col("of_text")), "left").select(*others, "removed_runs")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents without the runs of 24 or more words of whole lines that came before."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "text", "removed_runs")
