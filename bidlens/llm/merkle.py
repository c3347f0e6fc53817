"""A Merkle tree over a dataset, and proofs for many rows at once.

Rows with the same tree key form a tree in their order; the roots of these trees, in order of the key, form the top
tree. Every two neighbouring nodes become the SHA-256 of their digests as text; a last one without a neighbour is
hashed alone.

Rows are proved in blocks. A block first works out which nodes it can't derive from its own rows (the octopus
multiproof), fetches exactly those once, derives the nodes its rows share, and then writes out each row's proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.llm import tables

#: Rows hashed and proved together: 2 to this power.
BLOCK_LEVELS = 12
#: The tree over the roots of all others.
TOP = 0

_NODE = pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("index", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
NODE_TYPES = "tree bigint, level int, index bigint, size bigint, digest string"
_ASKED = pa.schema([("for_tree", pa.int64()), ("for_block", pa.int64()), *list(_NODE)[:3]])
ASKED_TYPES = "for_tree bigint, for_block bigint, tree bigint, level int, index bigint"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values as text, each with its length in bytes ahead; ``-`` stands for NULL.

    The lengths keep apart rows whose values only join to the same text.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def parent(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    return (leaves - 1).bit_length()


def width(leaves: int, level: int) -> int:
    """Nodes on a level of a tree."""
    return -(-leaves >> level)


@dataclass(frozen=True)
class Manifest:
    """``leaves`` (``tree, position, size, digest, claimed, row``), ``nodes`` of all levels, and the number of ``trees`` below the top one.

    ``size`` is the number of leaves in the tree.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: int


def _leaves(rows: DataFrame) -> DataFrame:
    """``rows`` with ``tree``, counted from 1, ``position``, counted from 0 in its tree, and the tree's ``size``.

    Rows are dealt into ranges in order and numbered there, so one tree may hold any share of them. Only one
    count for each tree and range is added up in one task.
    """
    order = [F.col("key").asc_nulls_first(), F.col("place").asc_nulls_first(), F.col("digest")]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    numbered = tables.stored(sorted_rows, "ordered-rows")
    counts = numbered.groupBy("key", F.shiftright("number", 33).alias("range")).agg(F.count("*").alias("n"), F.min("number").alias("first"))
    tree = Window.partitionBy("key")
    counts = counts.select(
        F.col("key").alias("of_key"),
        F.col("range").alias("of_range"),
        F.dense_rank().over(Window.orderBy(order[0])).cast("long").alias("tree"),
        (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    same = F.col("key").eqNullSafe(F.col("of_key")) & (F.shiftright("number", 33) == F.col("of_range"))
    return numbered.join(counts, same).select("tree", (F.col("number") + F.col("shift")).alias("position"), "size", "digest", "claimed", "row")


def _levels(block: pa.Table) -> pa.Table:
    """All nodes above neighbouring nodes of one level, up to the block's own root or the tree's."""
    rows = block.sort_by("index").to_pylist()
    tree, level, size, index = (rows[0][c] for c in ("tree", "level", "size", "index"))
    digests, found = [r["digest"] for r in rows], []
    for up in range(1, min(BLOCK_LEVELS, height(size) - level) + 1):
        index >>= 1
        digests = [parent(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
        found += [{"tree": tree, "level": level + up, "index": index + i, "size": size, "digest": d} for i, d in enumerate(digests)]
    return pa.Table.from_pylist(found, _NODE)


def _grown(leaves: DataFrame, most: int) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree, index, size, digest``), of which the largest has ``most`` leaves."""
    at = found = leaves.select("tree", F.lit(0).alias("level"), "index", "size", "digest")
    for level in range(0, height(most), BLOCK_LEVELS):
        block = F.shiftright("index", BLOCK_LEVELS).alias("block")
        above = tables.stored(at.groupBy("tree", block).applyInArrow(_levels, NODE_TYPES), "tree-nodes")
        found = found.unionByName(above)
        at = above.where(F.col("level") == level + BLOCK_LEVELS)
    return found


def _is_root() -> Column:
    """Whether a node is the root of its tree: the first on the level above which no other is needed."""
    top = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    return (F.col("index") == 0) & (F.col("level") == top)


def build(rows: DataFrame, digest: Column, tree: str, order: str, keep: list[str], claimed: Column | None = None) -> Manifest:
    """The tree over the ``digest`` of all ``rows``: one tree for each value of column ``tree``, in order of column ``order``, NULL first.

    ``keep`` names the columns to return beside the proofs. ``claimed`` is a digest to check against the tree later, for instance
    that of the row as it was delivered. Rows that are equal in ``order`` follow each other by digest. No rows
    give a manifest without nodes.
    """
    own = {"key": F.col(f"`{tree}`"), "place": F.col(f"`{order}`"), "digest": digest, "claimed": digest if claimed is None else claimed}
    own["row"] = F.struct(*[F.col(f"`{c}`").alias(c) for c in keep])
    leaves = tables.stored(_leaves(rows.select(*[c.alias(name) for name, c in own.items()])), "tree-leaves")
    trees, most = leaves.agg(F.coalesce(F.max("tree"), F.lit(0)), F.coalesce(F.max("size"), F.lit(1))).first()
    nodes = _grown(leaves.withColumnRenamed("position", "index"), most)
    roots = nodes.where(_is_root()).select(F.lit(TOP).cast("long").alias("tree"), (F.col("tree") - 1).alias("index"), F.lit(trees).cast("long").alias("size"), "digest")
    return Manifest(leaves, nodes.unionByName(_grown(tables.stored(roots, "tree-roots"), max(trees, 1))), trees)


def missing_nodes(known: Iterable[int], leaves: int) -> Iterator[tuple[int, int]]:
    """``(level, index)`` of the fewest nodes that prove all leaves ``known`` together."""
    now = set(known)
    for level in range(height(leaves)):
        yield from sorted((level, i ^ 1) for i in now if i ^ 1 not in now and i ^ 1 < width(leaves, level))
        now = {i >> 1 for i in now}


def _siblings(nodes: dict[tuple[int, int], str], known: set[int], leaves: int) -> dict[int, list[str | None]]:
    """For each known leaf its sibling on every level (None where it has none), after deriving all shared nodes into ``nodes``."""
    levels = [known]
    for level in range(height(leaves)):
        levels.append({i >> 1 for i in levels[-1]})
        for i in levels[-1]:
            both = (nodes[level, 2 * i], *([nodes[level, 2 * i + 1]] if 2 * i + 1 < width(leaves, level) else []))
            nodes[level + 1, i] = parent(*both)
    above: dict[int, list[str | None]] = {0: []}
    for level in range(height(leaves) - 1, -1, -1):
        above = {i: [nodes.get((level, i ^ 1)), *above[i >> 1]] for i in levels[level]}
    return above


def _folded(digest: str, position: int, siblings: list[str | None]) -> str:
    for level, other in enumerate(siblings):
        right = position >> level & 1
        digest = parent(digest) if other is None else parent(other, digest) if right else parent(digest, other)
    return digest


def proofs(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """``wanted`` leaves of the manifest (default: all) with ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``proof_sha256`` hashes the siblings on the way from the leaf to the root. ``folded_root`` is the root that follows from the
    claimed digest and those siblings, and ``verified`` tells whether it is the dataset's.
    """
    trees = manifest.trees
    leaves = (manifest.leaves if wanted is None else wanted).withColumn("block", F.shiftright("position", BLOCK_LEVELS))

    def needs(block: pa.Table) -> pa.Table:
        tree, number, size = (block.column(c)[0].as_py() for c in ("tree", "block", "size"))
        wants = [(tree, *n) for n in missing_nodes(block.column("position").to_pylist(), size)]
        wants += [(TOP, *n) for n in missing_nodes([tree - 1], trees)]
        return pa.Table.from_pylist([dict(zip(_ASKED.names, (tree, number, *w))) for w in wants], _ASKED)

    def expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, size = (block.column(c)[0].as_py() for c in ("tree", "size"))
        positions = block.column("position").to_pylist()
        inside, top = {(0, p): d for p, d in zip(positions, block.column("digest").to_pylist())}, {}
        for n in fetched.to_pylist():
            (top if n["tree"] == TOP else inside)[n["level"], n["index"]] = n["digest"]
        below = _siblings(inside, set(positions), size)
        subroot = top[0, tree - 1] = inside[height(size), 0]
        above = _siblings(top, {tree - 1}, trees)[tree - 1]
        root = top[height(trees), 0]
        hashed = [parent(*filter(None, below[p] + above)) for p in positions]
        folded = [_folded(_folded(d, p, below[p]), tree - 1, above) for p, d in zip(positions, block.column("claimed").to_pylist())]
        for name, values in (("subroot", [subroot] * len(positions)), ("root", [root] * len(positions)), ("proof_sha256", hashed), ("folded_root", folded)):
            block = block.append_column(name, pa.array(values, pa.string()))
        return block.append_column("verified", pa.array([f == root for f in folded]))

    asked = leaves.select("tree", "block", "size", "position").groupBy("tree", "block").applyInArrow(needs, ASKED_TYPES)
    fetched = asked.join(manifest.nodes, ["tree", "level", "index"])
    found = [T.StructField(name, T.StringType()) for name in ("subroot", "root", "proof_sha256", "folded_root")]
    types = T.StructType([*leaves.schema.fields, *found, T.StructField("verified", T.BooleanType())])
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "for_block")).applyInArrow(expand, types).drop("block")
