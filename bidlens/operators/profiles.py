"""User profiles: tag weights summed per user, and views derived from them.

The long table ``(user_key, tag, weight)`` is the lossless form. It is one
``groupBy(user_key, tag)`` with partial aggregation, so a user with a huge number of
events is spread over its tags instead of landing in one task, and repeated tags of a
user are always merged. Nested and text views collect one user's distinct tags into
one row; their size is bounded by the tag vocabulary, not by the event count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_TAGS = 5
# log2 of the HLL sketch size: relative standard error about 1.04 / sqrt(2^14) = 0.8%.
HLL_LG_K = 14


def distinct_estimate(c: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` in a group, as a double.

    Uses the DataSketches HLL sketch: a group with few values keeps a short list of
    hashes (nearly exact and a few bytes), and only groups with many values grow to the
    full ``2^lg_k`` registers. That keeps the per-task partial state small when there are
    millions of groups, such as keyword tags, where a fixed-size sketch per group would
    outweigh the rows it summarizes. Sketches of the same column merge across tasks.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("double")


def user_profiles(tag_rows: DataFrame) -> DataFrame:
    """``(user_key, tag, weight)`` with ``weight`` the bigint sum over the tag rows."""
    return tag_rows.groupBy("user_key", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def without_slot_type_tags(profiles: DataFrame) -> DataFrame:
    """Drop ``LC<digits>`` slot-type tags, as the profile job as written does."""
    return profiles.where(~F.col("tag").rlike(r"\ALC[0-9]+\z"))


def _sorted_entries(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("user_key").agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("entries")
    )


def nested_profiles(profiles: DataFrame) -> DataFrame:
    """``(user_key, tags map<string,bigint>)``, one row per user, keys in tag order."""
    return _sorted_entries(profiles).select(
        "user_key", F.map_from_entries("entries").alias("tags")
    )


def profile_lines(profiles: DataFrame) -> DataFrame:
    """``line``: ``user,tag,weight,tag,weight,...`` with tags in code-point order, unescaped."""
    pairs = F.transform(
        "entries", lambda e: F.concat(e["tag"], F.lit(","), e["weight"].cast("string"))
    )
    return _sorted_entries(profiles).select(
        F.concat(F.col("user_key"), F.lit(","), F.array_join(pairs, ",")).alias("line")
    )


def top_tags(profiles: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """Each user's ``k`` heaviest tags, ties by tag: ``(user_key, rank, tag, weight)``.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per user inside each map
    task before the shuffle (a window group limit), so a heavy user costs ``k`` rows
    per task, not all of its tags.
    """
    w = Window.partitionBy("user_key").orderBy(F.col("weight").desc(), F.col("tag").asc())
    return (
        profiles.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_key", F.col("rank").cast("int").alias("rank"), "tag", "weight")
    )


def tag_audience_sizes(profiles: DataFrame) -> DataFrame:
    """Per tag: how many users carry it and the sum of their weights."""
    return profiles.groupBy("tag").agg(
        F.count("*").alias("users"), F.sum("weight").cast("bigint").alias("total_weight")
    )


def approx_tag_audience_sizes(tag_rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per tag: an HLL sketch estimate of the number of users carrying it.

    Works on the raw ``(user_key, tag, ...)`` tag rows, so no per-user profile has to be
    built first: each task folds its rows into one sketch per tag before the shuffle,
    and a hot tag costs one sketch per task. See ``distinct_estimate`` for the sketch.
    """
    return tag_rows.groupBy("tag").agg(distinct_estimate("user_key", lg_k).alias("users_estimate"))
