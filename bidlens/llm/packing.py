"""Packing documents into training sequences of several permitted lengths.

Best fit over bins of variable capacity: the longest pieces go first, each into the open
sequence with the least room that still holds it; when none does, a sequence of the length
with the lowest cost per token is opened. At the end each sequence shrinks to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import tables

WORD = re.compile(tables.WORD)
#: Permitted sequence lengths in words, with the cost of one sequence of each: its length plus a fixed overhead.
LENGTH_COSTS = {length: length + 32 for length in (256, 512, 1024, 2048, 4096)}
PACKED_SCHEMA = (
    "sequence_id string, capacity int, n_words int, "
    "pieces array<struct<doc_id: bigint, first_word: int, n_words: int>>, text string"
)


def best_fit(sizes: list[int], costs: Mapping[int, float]) -> list[tuple[int, list[int]]]:
    """Bins of ``(capacity, positions in sizes)``; every size is from 1 to the largest capacity.

    Ties go to the earlier item. ``open_rooms`` has bit r set while a bin with room r is open, so
    the best fit is its lowest bit at or above the size.
    """
    capacities = sorted(costs)
    bins: list[list[int]] = []
    used: list[int] = []
    by_room: dict[int, list[int]] = {}
    open_rooms, waiting = 0, sum(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        if fits := open_rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: costs[c] / min(c, waiting))
            chosen = len(bins)
            bins.append([])
            used.append(0)
        bins[chosen].append(item)
        used[chosen] += size
        waiting -= size
        if room := room - size:
            by_room.setdefault(room, []).append(chosen)
            open_rooms |= 1 << room
    return [(next(c for c in capacities if c >= n), items) for n, items in zip(used, bins)]


def pieces_of(text: str, longest: int) -> Iterator[tuple[int, int, str]]:
    """``(first word, words, text)`` of consecutive pieces of at most ``longest`` words.

    Joined again, the pieces are the whole text. A text without words has none.
    """
    count = len(text.encode("utf-8", "replace").split())
    if count <= longest:
        if count:
            yield 0, count, text
        return
    starts = [m.start() for i, m in enumerate(WORD.finditer(text)) if i and i % longest == 0]
    for i, (start, end) in enumerate(zip([0, *starts], [*starts, len(text)])):
        yield i * longest, min(longest, count - i * longest), text[start:end]


def pack_documents(docs: DataFrame, costs: Mapping[int, float] | None = None, docs_per_block: int = 2048, separator: str = "\n\n") -> DataFrame:
    """One row per packed sequence, with the pieces in it and their text joined by ``separator``.

    Documents are dealt by hash into blocks of about ``docs_per_block`` that are packed on their
    own, so memory stays bounded and reruns agree. Texts longer than the longest permitted
    length are cut between words. Documents with a NULL, empty or blank text take no room and are in
    no sequence. Only ``doc_id`` and ``text`` are read; a NULL ``doc_id`` stays NULL.
    """
    costs = dict(costs or LENGTH_COSTS)
    blocks = docs.count() // docs_per_block + 1

    def pack(key: tuple[int], block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "text"], kind="stable")
        pieces = [
            (None if pd.isna(doc_id) else int(doc_id), *piece)
            for doc_id, text in zip(block["doc_id"], block["text"])
            for piece in pieces_of(text, max(costs))
        ]
        rows = [
            (
                f"{key[0]}-{i}",
                capacity,
                sum(pieces[k][2] for k in items),
                [dict(zip(("doc_id", "first_word", "n_words"), pieces[k])) for k in items],
                separator.join(pieces[k][3] for k in items),
            )
            for i, (capacity, items) in enumerate(best_fit([p[2] for p in pieces], costs))
        ]
        return pd.DataFrame(rows, columns=["sequence_id", "capacity", "n_words", "pieces", "text"])

    return (
        docs.where("text IS NOT NULL")
        .select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
        .groupBy("block")
        .applyInPandas(pack, PACKED_SCHEMA)
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 256 to 4,096 words."""
    return pack_documents(tables.read(spark, tables_dir, "documents"))
