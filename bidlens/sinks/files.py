"""File sinks: Parquet snapshots, one-file JSON Lines and plain text.

Each writer takes the target path from its caller and refuses to overwrite an existing
path, so a finished output is never replaced in place; a new run writes a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidlens.session import stored

ERROR_IF_EXISTS = "errorifexists"


def write_parquet(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> str:
    """Snappy-compressed Parquet; fails if ``path`` already exists unless ``mode`` says otherwise."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)
    return path


def write_json_single_file(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> str:
    """JSON Lines in one part file. Fields that are NULL are left out of their line.

    The finished rows are moved to one partition by a shuffle, so the work before it
    (a report's aggregation, say) keeps its parallelism; only the write is single. Use it
    for reports whose size is bounded by their key space (regions, channels), not for
    event-level data.
    """
    df.repartition(1).write.mode(mode).json(path)
    return path


def write_text(df: DataFrame, path: str, column: str = "line", mode: str = ERROR_IF_EXISTS) -> str:
    """One line per row of the string column ``column``, as a set of part files."""
    df.select(column).write.mode(mode).text(path)
    return path


def write_text_and_return(lines: DataFrame, path: str) -> DataFrame:
    """Write ``line`` as text and return it, one row per line written.

    Both come from one stored copy, so the lines are computed once, and a key that holds a line break stays
    one row.
    """
    lines = stored(lines.select("line"), "text-lines")
    write_text(lines, path)
    return lines
