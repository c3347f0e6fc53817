"""Allow and block rules on hosts and paths, matched to urls by a sort-merge range join.

A host is turned into a key with its labels reversed (``www.example.com`` becomes
``com, example, www``), so a rule for a host and all its subdomains covers one interval of
keys. Urls and rules are sorted together by key; at any url, the last rule that started
before it carries the stack of nested rules around it, and the ones that do contain the url
are those whose key starts the url's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.llm import tables

#: Host, path and verdict of the rules that the report applies.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
RULE_SCHEMA = "host string, path string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of ``url``; both empty without ``://`` or for NULL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    parts = r"^([^/?#]*)([^?#]*)"
    pick = lambda group: F.coalesce(F.regexp_extract(rest, parts, group), F.lit(""))
    return tables.lower_ascii(pick(1)), pick(2)


def host_key(host: Column) -> Column:
    """Labels from the last to the first, each closed by U+0001, which sorts below any host character."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\u0001"), F.lit("\u0001"))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per rule host: its key and every rule for it or a host above it (``stack``).

    Rules with a NULL host or verdict are ignored; a NULL path covers every path. Of rules
    that repeat a host and path, ``block`` wins.
    """
    rules = (
        rules.where("host IS NOT NULL AND verdict IS NOT NULL")
        .select(tables.lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    nested = rules.select(F.col("host").alias("inner"), F.explode(F.array_distinct(above)).alias("host")).distinct()
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("width"),
        F.length("host").alias("host_width"),
        host_key(F.col("host")).alias("key"),
        "host",
        "path",
        "verdict",
    )
    return nested.join(rules, "host").groupBy("inner").agg(F.collect_set(rule).alias("stack")).select(
        host_key(F.col("inner")).alias("key"), "stack"
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", slices: int | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of the url.

    A rule fits its host and all subdomains when the path starts with the rule's path. The
    longest fitting rule wins, by length of host and path together, then by host. Urls without a
    fitting rule, NULL and malformed ones included, get a NULL rule and ``default``.
    Columns of ``pages`` with one of the four names are replaced.

    Pages are dealt into ``slices`` by hash, so a host with most of the pages is spread out;
    each slice is sorted with a copy of the rules and swept once. The copies are rows of the
    sort, which spills, and are never held in memory as a broadcast would be.
    """
    spark = pages.sparkSession
    slices = slices or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col(url))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    points = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"), host.alias("host"), path.alias("path")
    ).select(
        F.pmod(F.xxhash64("page"), F.lit(slices)).alias("slice"), host_key(F.col("host")).alias("key"), F.lit(1).alias("is_page"), "page", "host", "path"
    )
    starts = rule_stacks(rules).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), "key", F.lit(0).alias("is_page"), "stack"
    )
    sweep = Window.partitionBy("slice").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    swept = points.unionByName(starts, allowMissingColumns=True).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    fitting = F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"]) & F.startswith(F.col("path"), r["path"]))
    return (
        swept.where("is_page = 1")
        .withColumn("best", F.array_max(fitting))
        .select(
            "page.*",
            "host",
            "path",
            F.concat("best.host", "best.path").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the url of every stored page."""
    pages = tables.read(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, RULE_SCHEMA)
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
