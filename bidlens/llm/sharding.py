"""Resharding a corpus to equal sizes while moving as few bytes as possible.

Old shard sizes and new capacities form a transport problem: bytes that stay cost nothing,
bytes that change shard cost one each. Documents move in blocks: every large document is a
block of its own, the small ones of a shard are hashed into blocks.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.llm import tables
from bidlens.session import new_output_path

SHARDS = 16
#: Blocks into which the small documents of one shard are hashed, and the largest number of large documents per new shard.
BLOCKS = 512


def cheapest_transfers(old: list[int], capacities: list[float]) -> dict[tuple[int, int], float]:
    """Bytes to send from each old shard to each new one; the total of both lists is equal.

    Shard i keeps ``min(old, capacity)`` of its bytes; surpluses then fill gaps in order. No flow can
    move less than the surpluses, and this one moves exactly them, so its cost is minimal.
    """
    old = [*old, *[0] * (len(capacities) - len(old))]
    capacities = [*capacities, *[0.0] * (len(old) - len(capacities))]
    flow = {(i, i): min(a, b) for i, (a, b) in enumerate(zip(old, capacities)) if min(a, b) > 0}
    gaps = [[j, b - a] for j, (a, b) in enumerate(zip(old, capacities)) if b > a]
    for i, surplus in ((i, a - b) for i, (a, b) in enumerate(zip(old, capacities)) if a > b):
        while surplus > 1e-9 and gaps:
            sent = min(surplus, gaps[0][1])
            flow[i, gaps[0][0]] = sent
            surplus -= sent
            gaps[0][1] -= sent
            if gaps[0][1] <= 1e-9:
                gaps.pop(0)
    return flow


def place_blocks(blocks: list[tuple[int, int, int]], shards: int) -> list[int]:
    """The new shard of each block of ``(old shard, block, bytes)``.

    Blocks are placed largest first. Each old shard keeps blocks while they fit into what the cheapest transfers leave in
    place, and sends others along a transfer that still has room for them whole. What fits into
    none goes to the shard with the most room, so the smallest blocks even out the sizes.
    """
    old: dict[int, int] = defaultdict(int)
    for shard, _, size in blocks:
        old[shard] += size
    room = [sum(old.values()) / shards] * shards
    transfers: dict[int, dict[int, float]] = defaultdict(dict)
    for (i, j), sent in cheapest_transfers([old[i] for i in range(max([*old, shards - 1]) + 1)], room).items():
        transfers[i][j] = sent
    placed = [-1] * len(blocks)
    order = sorted(range(len(blocks)), key=lambda k: (-blocks[k][2], blocks[k][:2]))
    for k in order:
        shard, _, size = blocks[k]
        fits = [j for j, left in transfers[shard].items() if size <= left]
        if fits:
            placed[k] = max(fits, key=lambda j: (j == shard, transfers[shard][j], -j))
            transfers[shard][placed[k]] -= size
            room[placed[k]] -= size
    for k in (k for k in order if placed[k] < 0):
        placed[k] = max(range(shards), key=lambda j: (room[j], j == blocks[k][0], -j))
        room[placed[k]] -= blocks[k][2]
    return placed


def reshard(items: DataFrame, shards: int = SHARDS, sizes: DataFrame | None = None) -> DataFrame:
    """``items`` with their new ``shard`` and ``slot``, from columns ``key, size, old_shard``.

    ``key`` is a 64-bit hash of the item; ``old_shard`` counts from 0. Slots number the items of a shard from 0 without gaps.
    The plan takes two passes over ``sizes``: a stored copy of those three columns, for wide items. The driver gets one row per block: at most
    ``BLOCKS`` for each old shard and as many large items for each new one, whatever the size of the corpus.
    """
    sizes = items if sizes is None else sizes
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * (shards * BLOCKS) > total
    block = F.when(large, F.col("key")).otherwise(F.pmod("key", F.lit(BLOCKS)))
    blocks = sizes.groupBy("old_shard", block.alias("block")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    blocks.sort(key=lambda b: (b.old_shard, b.block))
    first = [0] * shards
    plan = []
    for b, shard in zip(blocks, place_blocks([b[:3] for b in blocks], shards)):
        plan.append((b.old_shard, b.block, shard, first[shard]))
        first[shard] += b.n
    placed = items.sparkSession.createDataFrame(plan, "old_shard int, block long, shard int, first long")
    in_block = Window.partitionBy("old_shard", "block").orderBy("key")
    return (
        items.withColumn("block", block)
        .join(F.broadcast(placed), ["old_shard", "block"])
        .withColumn("slot", F.col("first") + F.row_number().over(in_block) - 1)
        .drop("block", "first")
    )


def write_changed_shards(docs: DataFrame, path: str) -> DataFrame:
    """Write each shard that gains or loses documents to ``path/shard=N``, a new folder; the others keep their files.

    ``docs`` has the old and new shard of every document in ``old_shard`` and ``shard``. Returns all documents: the written ones as
    read back, the others from ``docs``.
    """
    pairs = [tuple(row) for row in docs.select("old_shard", "shard").distinct().collect()]
    changed = {shard for pair in pairs if pair[0] != pair[1] for shard in pair}
    docs.where(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(docs.schema).parquet(path)
    kept = {shard for _, shard in pairs} - changed
    return written.unionByName(docs.where(F.col("shard").isin(kept))) if kept else written


def equal_byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents moved from shards by source, which differ widely, to 16 shards of equal bytes.

    The changed shards are written to a new folder below the output root, and the rows describe what is stored there. A size is
    the bytes of the text plus one for its end; a NULL text counts as empty. Repeated rows get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    docs = tables.read(spark, tables_dir, "documents").withColumns(
        {
            "size": size,
            "key": F.xxhash64("doc_id", text),
            "old_shard": F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(SHARDS)).cast("int"),
        }
    )
    sizes = tables.stored(docs.select("key", "size", "old_shard"), "shard-sizes")
    placed = reshard(docs, sizes=sizes).drop("key", "size")
    shards = write_changed_shards(placed, new_output_path(spark, "document-shards"))
    return shards.select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )
