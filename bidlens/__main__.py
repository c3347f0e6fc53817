"""Command-line runner for the batch jobs: ``python -m bidlens`` or ``spark-submit``.

Every job reads a folder of stored tables (``bid_log.parquet``, ``app_dict_lines.parquet``,
...) and writes its result to the path given with ``--out`` (a new folder), or to the
configured JDBC database for the ``*-jdbc`` jobs. Raw text side inputs can be used
instead of the stored ones with ``--dictionary-text`` and ``--stop-words-text``. The
``sql`` job runs caller SQL over the event table registered as the view ``log``; the
``funnel`` job reports the nine metrics by any event columns (``--keys``) under either
rule set (``--rules``).

Examples::

    python -m bidlens ingest --raw '/logs/dt=2026-11-05/*/*.log.bz2' --out /tables/bid_log
    python -m bidlens region-funnel-text --tables /tables --out /reports/region
    spark-submit --py-files bidlens.zip bidlens/__main__.py region-funnel-jdbc \\
        --tables /tables --jdbc-url jdbc:mysql://db/ads --jdbc-user reporter \\
        --jdbc-password-env ADS_DB_PASSWORD
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import funnel as fn
from bidlens.operators import profiles, tags
from bidlens.operators.app_names import with_app_name, with_stored_app_name_as_written
from bidlens.plans import dictionaries, reports
from bidlens.schema import FIELD_COUNT
from bidlens.sinks.files import write_json_single_file, write_parquet, write_text
from bidlens.sinks.jdbc import APPEND, write_jdbc
from bidlens.sinks.report_text import funnel_lines
from bidlens.sources import raw_log, side_inputs, tables

FUNNEL_TABLES = {
    "region": (["provincename", "cityname"], "rpt_ll"),
    "carrier": (["ispname"], "equipment1"),
    "network": (["networkmannername"], "equipment2"),
    "device-type": (["devicetype"], "equipment3"),
    "os": (["client"], "equipment4"),
}


def _dictionary(spark: SparkSession, args) -> DataFrame:
    if args.dictionary_text:
        lines = side_inputs.read_text_lines(spark, args.dictionary_text)
        return side_inputs.app_dictionary(lines, "line_order")
    return side_inputs.app_dictionary(tables.app_dict_lines(spark, args.tables))


def _stop_words(spark: SparkSession, args) -> DataFrame:
    if args.stop_words_text:
        return spark.read.text(args.stop_words_text).select(F.col("value").alias("word"))
    return tables.stop_words(spark, args.tables)


def _jdbc(df: DataFrame, table: str, args) -> None:
    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    write_jdbc(df, args.jdbc_url, table, props, args.mode)


def run(spark: SparkSession, args) -> None:
    """Run the job named in ``args`` in ``spark``."""
    job = args.job
    if job == "ingest":
        lines = raw_log.read_log_text(spark, args.raw)
        write_parquet(raw_log.typed_events(lines), args.out)
        if args.rejected_out:
            quarantined = raw_log.with_fields(lines).where(F.col("field_count") < FIELD_COUNT)
            write_parquet(quarantined.select("file_name", "value", "field_count"), args.rejected_out)
        return
    events = tables.bid_log(spark, args.tables)
    if job == "region-count-json":
        write_json_single_file(reports.count_by_region(events), args.out)
    elif job == "region-count-jdbc":
        _jdbc(reports.count_by_region(events), "rpt_pc_count", args)
    elif job.endswith("-funnel-jdbc"):
        keys, table = FUNNEL_TABLES[job.removesuffix("-funnel-jdbc")]
        _jdbc(fn.funnel(events, keys), table, args)
    elif job == "region-funnel-text":
        keys = ["provincename", "cityname"]
        write_text(funnel_lines(fn.funnel(events, keys, fn.AS_WRITTEN), keys), args.out)
    elif job == "channel-funnel-text":
        keys = ["adplatformproviderid"]
        write_text(funnel_lines(fn.funnel(events, keys, fn.AS_WRITTEN), keys), args.out)
    elif job == "app-funnel-text":
        named = with_app_name(events, _dictionary(spark, args), fn.AS_WRITTEN)
        write_text(funnel_lines(fn.funnel(named, ["app_name"], fn.AS_WRITTEN), ["app_name"]), args.out)
    elif job == "app-funnel-stored-text":
        named = with_stored_app_name_as_written(events, tables.app_store(spark, args.tables))
        write_text(funnel_lines(fn.funnel(named, ["app_name"], fn.AS_WRITTEN), ["app_name"]), args.out)
    elif job == "publish-app-dictionary":
        merged = dictionaries.merge_app_store(tables.app_store(spark, args.tables), _dictionary(spark, args))
        write_parquet(merged, args.out)
    elif job == "user-profile-text":
        tag_rows = tags.event_tags(events, _dictionary(spark, args), _stop_words(spark, args))
        write_text(profiles.profile_lines(profiles.user_profiles(tag_rows)), args.out)
    elif job == "funnel":
        keys = [k.strip() for k in args.keys.split(",") if k.strip()]
        report = fn.funnel(events, keys, args.rules)
        if args.format == "text":
            write_text(funnel_lines(report, keys), args.out)
        elif args.format == "json":
            write_json_single_file(report, args.out)
        else:
            write_parquet(report, args.out)
    elif job == "sql":
        result = reports.sql_over_log(events, args.query)
        if args.format == "json":
            write_json_single_file(result, args.out)
        else:
            write_parquet(result, args.out)
    elif job == "user-profiles":
        tag_rows = tags.event_tags(events, _dictionary(spark, args), _stop_words(spark, args))
        write_parquet(profiles.user_profiles(tag_rows), args.out)
    else:
        raise SystemExit(f"unknown job {job}")


JOBS = [
    "ingest",
    "region-count-json",
    "region-count-jdbc",
    *[f"{name}-funnel-jdbc" for name in FUNNEL_TABLES],
    "region-funnel-text",
    "channel-funnel-text",
    "app-funnel-text",
    "app-funnel-stored-text",
    "publish-app-dictionary",
    "user-profile-text",
    "user-profiles",
    "sql",
    "funnel",
]


def parse(argv: list[str]) -> argparse.Namespace:
    """Parse and check command-line arguments."""
    parser = argparse.ArgumentParser(prog="bidlens", description="Run one bidlens batch job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", help="folder of stored tables")
    parser.add_argument("--raw", help="raw log text files (ingest)")
    parser.add_argument("--out", help="output folder; must not exist")
    parser.add_argument("--rejected-out", help="quarantine folder for lines ingest drops")
    parser.add_argument("--dictionary-text", help="raw app dictionary export instead of the stored lines")
    parser.add_argument("--stop-words-text", help="raw stop-word file instead of the stored words")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env", help="environment variable holding the password")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--mode", default=APPEND, help="JDBC save mode (default append)")
    parser.add_argument("--query", help="SQL over the event table, registered as the view log (sql job)")
    parser.add_argument(
        "--format", choices=["parquet", "json", "text"], default="parquet", help="output of the sql and funnel jobs"
    )
    parser.add_argument("--keys", help="comma-separated event columns to group the funnel job by")
    parser.add_argument("--rules", choices=list(fn.RULE_SETS), default=fn.STANDARD, help="funnel rule set")
    args = parser.parse_args(argv)
    if args.job == "ingest" and not (args.raw and args.out):
        parser.error("ingest needs --raw and --out")
    if args.job != "ingest" and not args.tables:
        parser.error("this job needs --tables")
    if args.job == "sql" and not args.query:
        parser.error("the sql job needs --query")
    if args.job == "sql" and args.format == "text":
        parser.error("the sql job writes parquet or json")
    if args.job == "funnel" and not args.keys:
        parser.error("the funnel job needs --keys")
    if args.job.endswith("-jdbc") and not args.jdbc_url:
        parser.error("JDBC jobs need --jdbc-url")
    if not args.job.endswith("-jdbc") and not args.out:
        parser.error("this job needs --out")
    return args


def main(argv: list[str] | None = None) -> None:
    """Entry point: parse arguments, get a session and run the job."""
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"bidlens {args.job}").getOrCreate()
    run(spark, args)


if __name__ == "__main__":
    main()
