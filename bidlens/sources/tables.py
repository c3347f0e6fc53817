"""Readers for the stored tables the jobs start from.

Every table is one Parquet data set named ``<name>.parquet`` inside a tables folder.
Reading is lazy: Catalyst prunes columns and pushes filters into the Parquet scan, so
a report that needs 11 of the 85 event columns reads only those 11.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BID_LOG = "bid_log"
LOG_LINES = "log_lines"
APP_DICT_LINES = "app_dict_lines"
APP_STORE = "app_store"
STOP_WORDS = "stop_words"


def table_path(tables_dir: str, name: str) -> str:
    """Location of the stored table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one stored table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def bid_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ad-event table (85 columns)."""
    return read_table(spark, tables_dir, BID_LOG)


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log text lines: ``file_name``, ``line_no``, ``value``."""
    return read_table(spark, tables_dir, LOG_LINES)


def app_dict_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw app-dictionary export lines: ``line_no``, ``value``."""
    return read_table(spark, tables_dir, APP_DICT_LINES)


def app_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published app dictionary: ``appid``, ``app_name``, ``updated_at``."""
    return read_table(spark, tables_dir, APP_STORE)


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word file lines: ``word``."""
    return read_table(spark, tables_dir, STOP_WORDS)
