"""Readable quality rules learned from labels: a decision list over text statistics.

Sequential covering finds one conjunction of thresholds at a time that singles out badly rated
documents, removes what it covers and goes on. Every step is one aggregation of label counts
per statistic and bin over all labelled documents. The list becomes a Spark conditional expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import tables

WINDOW = 5
BINS = 40
#: Statistics a rule may test, as SQL over the columns of ``text_statistics``.
TESTED = {
    "n_words": "cast(n_words AS double)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "cast(n_dup_lines AS double)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "stop_share": "n_stops / greatest(n_words, 1)",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more in ``words``, the first included.

    Windows are compared by 64-bit hash. Only texts with a repeated window sort their windows; a
    covered stretch is measured from the gaps between the starts of repeated windows.
    """

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeated_starts(in_order: Column) -> Column:
        same = lambda w, at: F.coalesce(F.get(in_order, at)["h"] == w["h"], F.lit(False))
        twice = F.filter(in_order, lambda w, k: same(w, k - 1) | same(w, k + 1))
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(let(placed, repeated_starts), covered))

    windows = let(words, lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW))))
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(windows, count)).cast("long")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts of words, characters, symbols and repeats in it.

    NULL and empty texts have 0 everywhere. Columns of ``docs`` that bear a statistic's name are replaced.
    """
    own = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(own, "\n"), lambda line: F.rlike(line, F.lit(tables.WORD)))
    counts = {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(own, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_distinct_words": F.size(F.array_distinct("words")).cast("long"),
        "n_capitals": F.regexp_count(own, F.lit(r"\p{Lu}")).cast("long"),
        "n_stops": F.regexp_count(own, F.lit(r"[.!?]")).cast("long"),
    }
    kept = [c for c in docs.columns if c not in counts and c not in (text, "words")]
    return docs.withColumn("words", F.regexp_extract_all(own, F.lit(tables.WORD), F.lit(0))).select(*[F.col(f"`{c}`") for c in kept], *[c.alias(n) for n, c in counts.items()])


@dataclass(frozen=True)
class Condition:
    statistic: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(TESTED[self.statistic])
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def all_of(rule: Rule) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column()
    return met


def _best_condition(counts: dict, edges: dict[str, list[float]], bad: int, good: int) -> tuple[float, Condition | None, tuple[int, ...]]:
    """The threshold with the highest FOIL gain; with it, what it covers: bad, good, and the same in the pruning part."""
    before = math.log2(bad / (bad + good))
    best = (0.0, None, (0, 0, 0, 0))
    for name, bins in counts.items():
        total = [sum(b[i] for b in bins.values()) for i in range(4)]
        below = [0, 0, 0, 0]
        for k, edge in enumerate(edges[name]):
            below = [n + m for n, m in zip(below, bins.get(k, (0, 0, 0, 0)))]
            for at_least, part in ((True, [t - n for t, n in zip(total, below)]), (False, below)):
                if part[0]:
                    gain = part[0] * (math.log2(part[0] / (part[0] + part[1])) - before)
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(name, at_least, edge), tuple(part))
    return best


def _bin_of(value: Column, edges: list[float]) -> Column:
    """Number of ``edges`` that ``value`` reaches."""
    return F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= value))


def learn_rules(rated: DataFrame, most_rules: int = 10, most_conditions: int = 4, least_precision: float = 0.9, least_cover: int = 3) -> list[Rule]:
    """Ordered rules for bad documents from ``text_statistics`` with a column ``quality`` of 0 and 1.

    ``rated`` must be a stored table. Two thirds of the rows, by hash, grow a rule condition by condition; the
    rest decide where to cut it back. Learning ends when a rule finds fewer than ``least_cover`` bad documents or
    too many good ones there. The driver only sees counts per statistic and bin.
    """
    quantiles = [i / BINS for i in range(1, BINS)]
    found = rated.agg(*[F.percentile_approx(F.expr(value), quantiles, 10_000).alias(name) for name, value in TESTED.items()]).first()
    edges = {name: sorted(set(found[name] or [])) for name in TESTED}
    binned = [
        F.struct(F.lit(name).alias("statistic"), _bin_of(F.expr(TESTED[name]), cuts).alias("bin"))
        for name, cuts in edges.items()
        if cuts
    ]
    if not binned:
        return []
    grows = F.pmod(F.xxhash64(*map(F.expr, TESTED.values())), F.lit(3)) > 0
    sums = [F.sum((part & (F.col("quality") == q)).cast("long")) for part in (grows, ~grows) for q in (0, 1)]
    rules: list[Rule] = []
    left = rated
    while len(rules) < most_rules:
        rule, precisions, inside = (), [], left
        while len(rule) < most_conditions:
            counts: dict = defaultdict(dict)
            cells = inside.select("*", F.explode(F.array(*binned)).alias("cell")).groupBy("cell").agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)])
            for row in cells.collect():
                counts[row.cell.statistic][row.cell.bin] = tuple(row[1:])
            if not counts:
                break
            bad, good, *_ = (sum(b[i] for b in next(iter(counts.values())).values()) for i in range(4))
            if not bad or not good:
                break
            _, condition, (_, _, held_bad, held_good) = _best_condition(counts, edges, bad, good)
            if condition is None:
                break
            rule = (*rule, condition)
            precisions.append((held_bad / max(1, held_bad + held_good), held_bad))
            inside = inside.where(condition.column())
        sound = [i for i, (precision, cover) in enumerate(precisions) if precision >= least_precision and cover >= least_cover]
        if not sound:
            break
        best = max(sound, key=lambda i: (precisions[i][0] * precisions[i][1] / (precisions[i][1] + 1), -i))
        rules.append(rule[: best + 1])
        left = left.where(~all_of(rules[-1]))
    return rules


def deciding_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that a row of ``text_statistics`` meets, NULL if none."""
    decision = F.lit(None).cast("string")
    for rule in reversed(rules):
        decision = F.when(all_of(rule), " and ".join(map(str, rule))).otherwise(decision)
    return decision


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every stored document, and whether it passes the fixed limits and the learned rules."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    found = tables.stored(text_statistics(docs), "text-statistics")
    labels = tables.read(spark, tables_dir, "labels").where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rules = learn_rules(tables.stored(found.join(labels, "doc_id"), "rated-statistics"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), deciding_rule(rules).alias("rule")
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
