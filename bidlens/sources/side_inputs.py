"""Side inputs of the reports and the tagger: the app dictionary and the stop words.

The app dictionary export is tab-separated text. Field 1 (counting from 0) is the app
name and field 4 the app ID; lines with fewer than 5 fields are ignored, and when an
app ID appears on several lines the later line wins. The stop-word file has one word
per line, taken verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DICT_MIN_FIELDS = 5
DICT_NAME_FIELD = 1
DICT_APPID_FIELD = 4


def app_dictionary(lines: DataFrame, order: str | Column = "line_no") -> DataFrame:
    """``(appid, dict_name)``, one row per app ID, the line with the largest ``order`` winning.

    ``lines`` has a ``value`` column of raw lines and an ordering column. Both fields are
    kept verbatim: an app ID of spaces is an ordinary key and an empty name is kept.
    The pick is ``max_by`` inside a partial aggregate, so repeated IDs are resolved
    before anything is joined or published.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    fields = F.split(F.col("value"), "\t", -1)
    return (
        lines.select(fields.alias("f"), order_col.alias("_order"))
        .where(F.size("f") >= DICT_MIN_FIELDS)
        .select(
            F.col("f")[DICT_APPID_FIELD].alias("appid"),
            F.col("f")[DICT_NAME_FIELD].alias("dict_name"),
            "_order",
        )
        .groupBy("appid")
        .agg(F.max_by("dict_name", "_order").alias("dict_name"))
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with an ordering key that follows file and position.

    The key is ``(file path, block start, row id)``; within a block the row id grows
    with the line, so ``max_by`` over it picks the later of two lines of one file.
    """
    return spark.read.text(path).select(
        "value",
        F.struct(
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id(),
        ).alias("line_order"),
    )


def stop_word_set(words: DataFrame) -> DataFrame:
    """Distinct stop words, verbatim: no trimming and no case or width folding."""
    return words.select("word").distinct()
