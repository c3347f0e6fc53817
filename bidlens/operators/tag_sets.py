"""Which tags go together: users that two tags share, and sets of tags that often occur on the same event."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bidlens.session import stored

#: A set of tags is frequent if this percentage of all events has all of them.
FREQUENT_PERCENT = 1
#: Pairs of tags that one task makes and counts, about 70 bytes of memory each.
PAIRS_PER_TASK = 4_000_000


def _tag_pairs(coded: DataFrame, per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """``number, other`` for every two tags of a user, the lower one first, from a stored table ``user_key, number``.

    A few tags make many pairs, so tasks are cut by the pairs they will make. A user with more than ``per_task`` is spread over several.
    """
    n = F.col("n")
    users = stored(coded.groupBy("user_key").agg(F.count("*").alias("n")), "tags-of-users")
    tasks = (users.agg(F.sum(n * (n - 1) / 2)).first()[0] or 0) // per_task + 1
    hot = users.select("user_key", F.ceil(n * (n - 1) / 2 / per_task).cast("int").alias("pieces")).where("pieces > 1")
    rows = coded.join(hot, "user_key", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    lower = rows.select("user_key", "number", F.pmod(F.xxhash64("number"), "pieces").cast("int").alias("piece"))
    other = rows.select("user_key", F.col("number").alias("other"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    lower, other = (side.repartition(int(tasks), "user_key", "piece") for side in (lower, other))
    return lower.join(other, ["user_key", "piece"]).where("number < other").select("number", "other")


def audience_overlap(profiles: DataFrame) -> DataFrame:
    """``tag_a, tag_b, users_a, users_b, shared_users`` for every pair of tags that share a user; ``tag_a`` comes first in code-point order.

    ``profiles`` has one row for each user and tag. Tags are numbered in order, so pairs are counted as two numbers and named afterwards.
    """
    members = stored(profiles.select("user_key", "tag"), "tag-members")
    sizes = members.groupBy("tag").agg(F.count("*").alias("users")).orderBy("tag").withColumn("number", F.monotonically_increasing_id())
    sizes = stored(sizes, "numbered-tags")
    coded = stored(members.join(sizes, "tag").select("user_key", "number"), "numbered-members")
    pairs = _tag_pairs(coded).groupBy("number", "other").agg(F.count("*").alias("shared_users"))
    side = lambda name, number: sizes.select(F.col("tag").alias(f"tag_{name}"), F.col("users").alias(f"users_{name}"), F.col("number").alias(number))
    named = pairs.join(side("a", "number"), "number").join(side("b", "other"), "other")
    return named.select("tag_a", "tag_b", "users_a", "users_b", "shared_users")


class ClosedSet(NamedTuple):
    """Tags that no further tag accompanies on all their events.

    ``near`` holds the other tags that are frequent together with the set. Only those above ``last`` extend it, so no set is found twice.
    """

    tags: frozenset[int]
    events: int
    near: list[int]
    last: int


def _tags_beside(sets: list[ClosedSet], n_tags: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts, for each of ``sets`` and two tags near it, the events of a partition that have them all."""
    wanted = [(sorted(s.tags), s.near, [tag for tag in s.near if tag > s.last]) for s in sets]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((len(added), len(near)), np.int64) for _, near, added in wanted]
        for batch in batches:
            tags = batch.column("tags")
            has = np.zeros((n_tags, len(tags)), bool)
            has[tags.flatten().to_numpy(), np.repeat(np.arange(len(tags)), tags.value_lengths().to_numpy())] = True
            for counts, (inside, near, added) in zip(found, wanted):
                events = np.flatnonzero(np.logical_and.reduce(has[inside], axis=0)) if inside else slice(None)
                beside = has[near][:, events].astype(np.float32)  # exact: a batch has far fewer than 2^24 events
                counts += (beside[-len(added) :] @ beside.T).astype(np.int64)
        for i, (counts, (_, near, added)) in enumerate(zip(found, wanted)):
            row, column = counts.nonzero()
            columns = [np.full(len(row), i), np.array(added)[row], np.array(near)[column], counts[row, column]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["set", "tag", "other", "n"])

    return count


def _larger_sets(sets: list[ClosedSet], counted: list[Row], least: float) -> list[ClosedSet]:
    """The closed sets that come from adding one tag to each of ``sets``, and all tags that are always with it."""
    beside: dict[tuple[int, int], dict[int, int]] = defaultdict(dict)
    for i, tag, other, n in counted:
        beside[i, tag][other] = n
    larger = []
    for (i, tag), counts in beside.items():
        events = counts[tag]
        always = [other for other, n in counts.items() if n == events]
        if events >= least and min(always) == tag:  # otherwise the lowest of these tags leads to the same set
            near = sorted(other for other, n in counts.items() if least <= n < events)
            larger.append(ClosedSet(sets[i].tags.union(always), events, near, tag))
    return larger


def frequent_tag_sets(event_tags: DataFrame, events: int, percent: int = FREQUENT_PERCENT) -> DataFrame:
    """``tags, events`` for each set of two or more tags that at least ``percent`` of all ``events`` have, unless a further tag is on all of those.

    ``event_tags`` has one row for each event and distinct tag. Only tags that are frequent alone can be in a frequent set; there are at
    most ``100 / percent`` times as many as tags on an average event, so the others are dropped before events are put together.

    Sets grow by one tag in each pass over the events, and take in at once every tag that is always with them. So many tags that
    occur only together make one set instead of all their combinations. The driver holds the sets found, whose number
    depends on the share asked for and not on the number of events.
    """
    spark = event_tags.sparkSession
    event_tags = stored(event_tags, "tags-of-events")
    least = percent * events / 100
    single = event_tags.groupBy("tag").agg(F.count("*").alias("n")).where(F.col("n") * 100 >= percent * events)
    names = sorted(row["tag"] for row in single.select("tag").collect())
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(names)), "number int, tag string"))
    coded = event_tags.join(numbers, "tag").groupBy("event").agg(F.collect_list("number").alias("tags")).select("tags")
    coded = stored(coded, "frequent-tags-of-events")
    found: list[ClosedSet] = []
    grown = [ClosedSet(frozenset(), events, list(range(len(names))), -1)]
    while grown := [s for s in grown if s.near and s.near[-1] > s.last]:
        counted = coded.mapInArrow(_tags_beside(grown, len(names)), "set long, tag long, other long, n long")
        grown = _larger_sets(grown, counted.groupBy("set", "tag", "other").agg(F.sum("n")).collect(), least)
        found += grown
    rows = [([names[tag] for tag in sorted(s.tags)], s.events) for s in found if len(s.tags) > 1]
    return spark.createDataFrame(rows, "tags array<string>, events long")
