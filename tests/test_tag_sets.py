"""Frequent tag sets against counting every combination on every event."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from bidlens.operators import tag_sets, tags
from bidlens.operators.identity import identified_events
from bidlens.sources import side_inputs, tables


def closed_sets(events: list[frozenset], least: float) -> set[tuple[tuple[str, ...], int]]:
    """All sets of two or more tags on ``least`` events that lose an event with any further tag."""
    single = Counter(tag for tags_ in events for tag in tags_)
    events = [frozenset(t for t in tags_ if single[t] >= least) for tags_ in events]
    found = set()
    counts: Counter = Counter()
    for tags_, n in Counter(events).items():
        for size in range(2, len(tags_) + 1):
            for some in combinations(sorted(tags_), size):
                counts[some] += n
    largest: Counter = Counter()
    for some, n in counts.items():
        for i in range(len(some)):
            rest = some[:i] + some[i + 1 :]
            largest[rest] = max(largest[rest], n)
    found = {(some, n) for some, n in counts.items() if n >= least and largest[some] < n}
    return found


def test_no_frequent_set_is_missed(spark, sf001):
    events = tables.bid_log(spark, sf001)
    rows = tags.tags_of_events(events, side_inputs.app_dictionary(tables.app_dict_lines(spark, sf001)), tables.stop_words(spark, sf001))
    total = identified_events(events).count()
    of_event: dict[int, set] = {}
    for event, tag in rows.collect():
        of_event.setdefault(event, set()).add(tag)
    for percent in (1, 20):
        got = {(tuple(r["tags"]), r["events"]) for r in tag_sets.frequent_tag_sets(rows, total, percent).collect()}
        assert got == closed_sets(list(map(frozenset, of_event.values())), percent * total / 100)


def test_small_and_empty_inputs(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a"), (3, "c")], "event long, tag string")
    assert sorted(map(tuple, tag_sets.frequent_tag_sets(rows, 3).collect())) == [(["a", "b"], 2), (["a", "c"], 1)]
    assert tag_sets.frequent_tag_sets(rows.where("false"), 0).count() == 0
    profiles = spark.createDataFrame([("u", "b"), ("u", "a"), ("v", "a"), ("w", "c")], "user_key string, tag string")
    assert [tuple(r) for r in tag_sets.audience_overlap(profiles).collect()] == [("a", "b", 2, 1, 1)]


def test_many_tags_that_only_occur_together_make_one_set(spark):
    together = [(event, f"t{i:02}") for event in range(4) for i in range(40)]
    rows = spark.createDataFrame([*together, (4, "t00"), (4, "t39"), (5, "t39")], "event long, tag string")
    want = [([f"t{i:02}" for i in range(40)], 4), (["t00", "t39"], 5)]
    assert sorted(map(tuple, tag_sets.frequent_tag_sets(rows, 6).collect()), key=lambda r: r[1]) == want


def test_pairs_of_a_user_with_many_tags_are_spread_over_tasks(spark):
    tags_of = {"hot": range(200), **{f"u{i}": range(i, i + 20) for i in range(100)}}
    coded = spark.createDataFrame([(user, n) for user, numbers in tags_of.items() for n in numbers], "user_key string, number long")
    pairs = tag_sets._tag_pairs(coded, per_task=2000).withColumn("task", F.spark_partition_id()).collect()
    assert Counter((p.number, p.other) for p in pairs) == Counter(pair for numbers in tags_of.values() for pair in combinations(numbers, 2))
    assert max(Counter(p.task for p in pairs).values()) < 10_000
