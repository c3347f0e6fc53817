"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's set is its distinct five-word shingles. Its sketch keeps the least hashes of the set. Documents
meet in inverted lists of three neighbouring retained values: two sets that are similar enough to
link have such a triple in common, while documents with only a passage in common seldom
do. A pair goes on if the sketch of its union estimates enough overlap, and is linked if the Jaccard
similarity of the full sets confirms it. Linked documents form groups.

Documents with equal sets are one node from the start. In each list only a few pivots are compared
with the members that are not yet in their group, more in each pass; compared pivots leave the list, and a
list ends when one group is left in it. So a large group of copies costs a few comparisons for each
member, and still no pair that could join two groups is skipped.

A text that was copied often, with other edits each time, leaves many copies that resemble each other but fall short
of a link. After the first pass they are measured against what is usual among them: copies near the usual set are
linked through the most usual one, and copies with too many differences of their own can have no partner and leave the lists.
The rest share most of their lists, so from then on a family is one list, in which each pair meets once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.llm import tables
from bidlens.operators.linking import connected_components

SHINGLE = 5
#: Linked at this percentage of the union, or more, unless a caller names another one.
SIMILAR = 85
#: The least percentage that the inverted lists can serve.
LEAST_SIMILAR = 80
#: Fewest retained values per sketch.
RETAINED = 48
#: Estimates spread by about 0.05; pairs estimated this much lower than the least similarity cannot reach it.
MARGIN = 0.27
#: Factor by which the pivots of a list grow from pass to pass.
MORE_PIVOTS = 64
SKETCHED = "doc_id long, text_key long, n_shingles long, node long, sketch array<bigint>"

_FACTOR, _MIX_1, _MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53))
_SHIFT = np.uint64(33)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of ``text``, A-Z in lower case.

    With fewer words the whole sequence is the only shingle; without words there is none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(words))
    n = len(words) - size + 1
    joined = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        joined = joined * _FACTOR + hashes[k : k + n]
    for factor in (_MIX_1, _MIX_2):
        joined = (joined ^ (joined >> _SHIFT)) * factor
    return np.unique(joined ^ (joined >> _SHIFT))


def retained(similar: int) -> int:
    """Values per sketch with which sets that are ``similar`` % alike share no triple with a chance below 1e-9."""
    share, n = similar / 100, 0
    # Chances that no three neighbours were common so far, by the number of common ones at the end.
    chances = [1.0, 0.0, 0.0]
    while n < RETAINED or n % 4 or sum(chances) >= 1e-9:
        chances = [(1 - share) * sum(chances), share * chances[0], share * chances[1]]
        n += 1
    return n


def sketched(docs: DataFrame, similar: int) -> DataFrame:
    """``SKETCHED`` rows, one per row of ``docs``: set size, a hash of the whole set, and its least values."""
    size = retained(similar)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            sets = [shingles(t) for t in docs["text"].fillna("")]
            nodes = [np.uint64(xxhash.xxh64_intdigest(s.tobytes())).astype(np.int64) for s in sets]
            yield pd.DataFrame(
                {
                    "doc_id": docs["doc_id"],
                    "text_key": docs["text_key"],
                    "n_shingles": [len(s) for s in sets],
                    "node": nodes,
                    "sketch": [(s[:size] ^ np.uint64(1 << 63)).astype(np.int64) for s in sets],
                }
            )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInPandas(sketch, SKETCHED)


def inverted_lists(nodes: DataFrame, similar: int) -> DataFrame:
    """``key, node, n_shingles``: one row per triple of neighbouring retained values.

    The smallest sets reach the similarity with no set but their own and are left out. At 80% a set of four links with
    the same four and a fifth, which can part every triple; so these sets also meet in lists of four values.
    """
    least = -(-similar // (100 - similar))
    triple = lambda i: F.xxhash64(*[F.get("sketch", i + k) for k in range(3)])
    keys = F.transform(F.sequence(F.lit(0), F.size("sketch") - 3), triple)
    if least == 4:
        fours = [F.xxhash64(F.concat(F.slice("sketch", 1, k), F.slice("sketch", k + 2, 5))) for k in range(5)]
        keys = F.when(F.col("n_shingles") == 4, F.concat(keys, F.array(fours[4]))).when(F.col("n_shingles") == 5, F.concat(keys, F.array(*fours))).otherwise(keys)
    return nodes.where(F.col("n_shingles") >= least).select(F.explode(keys).alias("key"), "node", "n_shingles")


def _estimate(a: Column, b: Column, similar: int) -> Column:
    """Share of the least values of the union that both sketches hold."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, retained(similar))
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def _excess(differences: Column | str, n_shingles: str, similar: int) -> Column:
    """Two sets are similar enough if their ``_excess`` by the shingles that only one of them has adds up to 0 or less."""
    differences = F.col(differences) if isinstance(differences, str) else differences
    return (100 + similar) * differences - (100 - similar) * F.col(n_shingles)


def _pair(pivot: str) -> list[Column]:
    """A list member and the struct ``pivot`` as ``a, b`` with their groups, the greater node first."""
    ends = [F.struct("node", "component"), F.struct(f"{pivot}.node", f"{pivot}.component")]
    a, b = F.greatest(*ends), F.least(*ends)
    return [a["node"].alias("a"), b["node"].alias("b"), a["component"].alias("group_a"), b["component"].alias("group_b")]


def candidates(lists: DataFrame, nodes: DataFrame, pivots: int, turn: int, similar: int) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs of a pivot and a list member of another group that may be similar, and the pivots.

    ``lists`` gets its pivots from the least node in each of ``pivots`` parts of a list.
    """
    part = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(pivots))
    chosen = lists.groupBy("key", part.alias("part")).agg(F.min(F.struct("node", "n_shingles", "own", "shared", "component")).alias("pivot")).select("key", "pivot")
    chosen = tables.stored(chosen, "pivots", lists.count())
    gap = F.abs(F.col("shared") - F.col("pivot.shared"))
    close = _excess(F.col("own") + gap, "n_shingles", similar) + _excess("pivot.own", "pivot.n_shingles", similar) <= 0
    pairs = lists.join(chosen, "key").where((F.col("component") != F.col("pivot.component")) & close).select(*_pair("pivot")).distinct()
    left = nodes.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b"))
    likely = _estimate(F.col("sketch_a"), F.col("sketch_b"), similar) >= similar / 100 - MARGIN
    return pairs.join(left, "a").join(right, "b").where(likely).select(*pairs.columns), chosen


def listed_texts(lists: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, text`` for the nodes in ``lists``, from one document with each node's set.

    The only step that shuffles the texts of the corpus. The number of listed nodes has no bound, so the join sorts
    both sides at every size instead of broadcasting them while they are few.
    """
    sources = lists.select("node").distinct().join(nodes.select("node", "source"), "node").select("node", "source.*")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    same = texts["doc_id"].eqNullSafe(sources["doc_id"]) & (texts["text_key"] == sources["text_key"])
    return texts.join(sources.hint("merge"), same).select("node", "text").dropDuplicates(["node"])


def shingle_rows(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``node, shingle`` for every shingle of the nodes in ``members``."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            if sets:
                yield pd.DataFrame({"node": np.repeat(batch["node"].to_numpy(), [len(s) for s in sets]), "shingle": np.concatenate(sets).view(np.int64)})

    return texts.join(members.select("node"), "node").select("node", "text").mapInPandas(explode, "node long, shingle long")


def with_possible_partners(lists: DataFrame, members: DataFrame, held: DataFrame, similar: int) -> DataFrame:
    """``lists`` without members that have too many shingles which no other member has.

    ``members`` are the nodes in ``lists`` and ``held`` their shingles.
    """
    n_held = held.count()
    common = tables.stored(held.groupBy("shingle").count().where("count > 1").select("shingle"), "common-shingles", n_held)
    counted = held.join(common, "shingle").groupBy("node").agg(F.count("*").alias("common"))
    near = members.join(counted, "node").where(100 * F.col("common") >= similar * F.col("n_shingles"))
    return lists.join(tables.stored(near.select("node"), "possible-partners", n_held), "node")


def by_family(lists: DataFrame) -> DataFrame:
    """The members of ``lists`` that meet another group, with ``family`` as their only list.

    Groups that meet, directly or through others, are of one family.
    """
    first = lists.groupBy("key").agg(F.min("component").alias("lo"))
    n_listed = lists.count()
    edges = lists.join(tables.stored(first, "first-groups", n_listed), "key").select(F.col("component").alias("hi"), "lo").where("hi <> lo").distinct()
    settled = connected_components(tables.stored(edges, "edges", n_listed), is_stored=True)
    families = settled.select(F.col("node").alias("component"), F.col("root").alias("family"))
    families = families.unionByName(settled.select(F.col("root").alias("component"), F.col("root").alias("family")).distinct())
    members = lists.select("node", "n_shingles", "component").distinct()
    return members.join(tables.stored(families, "families", 2 * settled.count()), "component").withColumn("key", F.col("family"))


def with_differences(members: DataFrame, held: DataFrame, similar: int) -> DataFrame:
    """``members`` with ``own`` and ``shared`` counted against what is usual in each family.

    A shingle that more than half of a family's members have is usual. A member differs from the usual set by the
    shingles it adds and by those it lacks: ``own`` counts the differences that no other member has, ``shared`` the others.
    """
    held = tables.stored(held.join(members.select("node", "family"), "node"), "family-shingles")
    n_held, n_members = held.count(), members.count()
    sizes = tables.stored(members.groupBy("family").agg(F.count("*").alias("members")), "family-sizes", n_members)
    usual, lacking = 2 * F.col("count") > F.col("members"), F.col("members") - F.col("count")
    common = held.groupBy("family", "shingle").count().where("count > 1").join(sizes, "family")
    common = common.select("family", "shingle", (~usual).alias("added"), (usual & (lacking == 1)).alias("lacked_once"), (usual & (lacking > 1)).alias("lacked"))
    common = tables.stored(common, "usual-shingles", n_held)
    expected = common.groupBy("family").agg(F.count_if("lacked_once").alias("all_once"), F.count_if("lacked").alias("all_lacked"))
    counted = held.join(common, ["family", "shingle"]).groupBy("node")
    counted = counted.agg(F.count("*").alias("common"), *[F.count_if(c).alias(c) for c in ("added", "lacked_once", "lacked")])
    own = F.col("n_shingles") - F.col("common") + F.col("all_once") - F.col("lacked_once")
    shared = F.col("added") + F.col("all_lacked") - F.col("lacked")
    counted = members.join(counted, "node").join(tables.stored(expected, "family-differences", n_held), "family")
    counted = counted.select(*members.columns, own.alias("own"), shared.alias("shared"))
    return counted.where(similar * F.col("own") <= (100 - similar) * F.col("n_shingles"))


def near_members(lists: DataFrame, texts: DataFrame, similar: int) -> DataFrame:
    """The members of ``lists`` that may still have a partner, by family and with their differences."""
    n_listed = lists.count()
    members = tables.stored(lists.select("node", "n_shingles").distinct(), "members", n_listed)
    held = tables.stored(shingle_rows(texts, members), "open-shingles")
    lists = tables.stored(with_possible_partners(lists, members, held, similar), "near-lists")
    families = tables.stored(by_family(lists), "family-members", n_listed)
    families = tables.stored(with_differences(families, held, similar), "differences", held.count())
    return tables.stored(without_loners(families, similar), "near-members", n_listed)


def without_loners(lists: DataFrame, similar: int) -> DataFrame:
    """``lists`` without members whose own differences, and number of shared ones, rule out every member of their family.

    For each number of shared differences the best partner is known from the least ``_excess`` at every other number.
    """
    step = 100 + similar
    least = lists.groupBy("family", "shared").agg(F.min(_excess("own", "n_shingles", similar)).alias("least"))
    by_shared = Window.partitionBy("family").orderBy("shared")
    below = F.min(F.col("least") - step * F.col("shared")).over(by_shared) + step * F.col("shared")
    above = F.min(F.col("least") + step * F.col("shared")).over(by_shared.rowsBetween(0, Window.unboundedFollowing)) - step * F.col("shared")
    best = tables.stored(least.select("family", "shared", F.least(below, above).alias("best")), "best-partners", lists.count())
    return lists.join(best, ["family", "shared"]).where(_excess("own", "n_shingles", similar) + F.col("best") <= 0).drop("best")


def central_pairs(lists: DataFrame, similar: int) -> DataFrame:
    """Pairs of each family's most usual member and every member that must be similar to it.

    Two sets differ from each other by no more than both differ from the usual set.
    """
    far = _excess(F.col("own") + F.col("shared"), "n_shingles", similar)
    members = lists.select("family", "node", "component", far.alias("far"))
    centres = tables.stored(members.groupBy("family").agg(F.min(F.struct("far", "node", "component")).alias("centre")), "family-centres", lists.count())
    sure = (F.col("far") + F.col("centre.far") <= 0) & (F.col("component") != F.col("centre.component"))
    return members.join(centres, "family").where(sure).select(*_pair("centre"))


def confirmed(pairs: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Edges ``hi, lo`` between the groups of those ``pairs`` whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            sets = {t: shingles(t) for t in {*left, *right}}
            common = [len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(left, right)]
            yield pd.Series([100 * n >= least * (len(sets[a]) + len(sets[b]) - n) for n, a, b in zip(common, left, right)], dtype=bool)

    compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = tables.stored(texts.join(compared, "node").select("node", "text"), "compared-texts")
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    linked = pairs.join(left, "a").join(right, "b").where(similar("text_a", "text_b"))
    return linked.select(F.greatest("group_a", "group_b").alias("hi"), F.least("group_a", "group_b").alias("lo")).distinct()


def _merged(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """``groups`` with each ``component`` renamed to the one that ``joined`` (``node, root``) made it part of."""
    renamed = joined.select(F.col("node").alias("component"), "root")
    return groups.join(renamed, "component", "left").withColumn("component", F.coalesce("root", "component")).drop("root")


def _open_lists(lists: DataFrame) -> DataFrame:
    """The lists that still hold more than one group."""
    lists = tables.stored(lists, "compared-lists")
    groups = lists.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    keys = tables.stored(groups.where("least <> most").select("key"), "open-keys", lists.count())
    return tables.stored(lists.join(keys, "key").select(*lists.columns), "inverted-lists")


def grouped(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id`` for each row of ``docs``.

    Documents that share ``similar`` % of their union or more are linked; ``similar`` is 80 to 99.
    ``component_id`` is the least ``doc_id`` that links lead to. NULL, empty and blank texts have no shingle and
    are linked with nothing. Rows without ``doc_id`` join groups but name none.
    """
    if not LEAST_SIMILAR <= similar < 100:
        raise ValueError(f"similar must be {LEAST_SIMILAR} to 99, not {similar}")
    rows = tables.stored(sketched(docs, similar), "sketches")
    nodes = (
        rows.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("source"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    nodes = tables.stored(nodes, "nodes")
    lists = inverted_lists(nodes, similar)
    n_nodes = nodes.count()
    shared = tables.stored(lists.groupBy("key").count().where("count > 1").select("key"), "shared-keys", n_nodes * retained(similar))
    unknown = {"component": F.col("node"), "own": F.lit(0).cast("long"), "shared": F.col("n_shingles")}
    lists = tables.stored(lists.join(shared, "key").withColumns(unknown), "inverted-lists")
    texts = tables.stored(listed_texts(lists, nodes, docs), "listed-texts")
    named = nodes.select("node", "first_id", F.col("node").alias("component"))
    for turn in count():
        most_pairs = lists.count()
        if not most_pairs:
            break
        if turn == 1:
            lists = near_members(lists, texts, similar)
            pairs = central_pairs(lists, similar)
        else:
            per_list = MORE_PIVOTS ** max(turn - 1, 0)
            most_pairs *= per_list
            pairs, pivots = candidates(lists, nodes, per_list, turn, similar)
            lists = lists.join(pivots.select("key", F.col("pivot.node").alias("node")), ["key", "node"], "left_anti")
        pairs = tables.stored(pairs, "candidates", most_pairs)
        found = tables.stored(confirmed(pairs, texts, similar), "links", pairs.count())
        if not found.isEmpty():
            joined = connected_components(found, is_stored=True)
            lists, named = _merged(lists, joined), _merged(named, joined)
        lists = _open_lists(lists)
    named = tables.stored(named, "named-groups", n_nodes)
    names = tables.stored(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "group-names", n_nodes)
    named = named.join(names, "component").select("node", "component_id")
    joined = rows.join(tables.stored(named, "node-groups", n_nodes), "node", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "text_key", "n_shingles", own.alias("component_id"))


def one_of_each(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the least id stays.

    Documents without words stay; of rows that repeat both id and text one stays.
    """
    leaders = tables.stored(grouped(docs, similar).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_key").distinct(), "group-leaders")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("own_key"))
    same = keyed["id"].eqNullSafe(leaders["doc_id"]) & (keyed["own_key"] == leaders["text_key"])
    return keyed.join(leaders, same, "left_semi").dropDuplicates(["id", "own_key"]).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles, group and whether it leads the group, for every stored document."""
    return grouped(tables.read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
