"""Packing documents into token sequences of one length while they stream through a partition.

Each partition keeps a fixed number of open sequences. A document goes into the one with the least room that
still holds it; when none does, the fullest is closed and a new one takes its place. What is
open at the end of all partitions is merged in a second, much smaller pass. Texts never leave
the task that reads them.
"""

from __future__ import annotations

import os
import sys
import uuid
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import tables

#: Token that ends every document.
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 256
#: Open sequences that one task merges at the end.
MERGED_TOGETHER = 1024
ID_BYTES = 4
#: Longer words are tokenized anew each time, so the remembered ones take bounded memory.
REMEMBERED_BYTES, REMEMBERED_WORDS = 64, 1_000_000
PUNCTUATION = b".,;:!?"

_PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64()), ("doc_tokens", pa.int64())])
_SEQUENCE = pa.schema([("sequence_id", pa.int64()), ("n_tokens", pa.int32()), ("ids", pa.binary()), ("pieces", pa.list_(_PIECE))])
SEQUENCE_TYPES = (
    "sequence_id bigint, n_tokens int, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint>>"
)


class Piece(NamedTuple):
    """Consecutive tokens of one document, as little-endian 32-bit numbers."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES


class WordTokenizer:
    """Token numbers of whole texts, remembering those of each word.

    For vocabularies whose tokens never span white space, nor a letter and the punctuation after it. There a text's tokens are those
    of its parts in turn.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(file)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        normalizer = self._tokenizer.normalizer
        self._ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self._ids: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: Iterable[bytes]) -> None:
        """Tokenizes words made of letters together, which is faster; their last tokens tell them apart."""
        texts = {w: w.decode("utf-8", "replace") for w in words}
        letters = [w for w, text in texts.items() if text.isalpha()]
        (ids,) = self._encode([" ".join([texts[w] for w in letters])])
        ends = (np.flatnonzero(self._ends_word[ids]) + 1).tolist()
        if len(ends) == len(letters):
            packed = ids.tobytes()
            for word, start, end in zip(letters, [0, *ends], ends):
                self._ids[word] = packed[start * ID_BYTES : end * ID_BYTES]
                del texts[word]
        self._ids.update(zip(texts, [ids.tobytes() for ids in self._encode(list(texts.values()))]))

    def ids(self, text: str) -> bytes:
        data = text.encode("utf-8", "replace")
        words = (data.lower() if self._ignores_case else data).split()
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids.clear()
        found = list(map(self._ids.get, words))
        new = {word for word, ids in zip(words, found) if ids is None}
        if new:
            ended = [w for w in new if w[-1] in PUNCTUATION and w[-2:-1].isalnum()]
            parts = new.difference(ended).union([w[:-1] for w in ended], [w[-1:] for w in ended])
            self._remember(parts.difference(self._ids))
            for word in ended:
                self._ids[word] = self._ids[word[:-1]] + self._ids[word[-1:]]
            found = [self._ids[word] if ids is None else ids for word, ids in zip(words, found)]
            for word in new | parts:
                if len(word) > REMEMBERED_BYTES:
                    del self._ids[word]
        return b"".join(found)


def worker_tokenizer(file: str, run: str) -> WordTokenizer:
    """The tokenizer of this worker process, with the words it remembers from earlier tasks of the same run."""
    kept = vars(sys.modules.setdefault("bidlens_worker_tokenizer", ModuleType("bidlens_worker_tokenizer")))
    if kept.get("run") != run:
        kept.update(run=run, tokenizer=WordTokenizer(file))
    return kept["tokenizer"]


class OpenSequences:
    """A bounded set of sequences being filled by best fit."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self._by_room: list[tuple[int, int]] = []
        self._pieces: dict[int, list[Piece]] = {}
        self._opened = 0

    def add(self, piece: Piece) -> list[Piece] | None:
        """Places the piece; returns the contents of a sequence that this closed, if any."""
        if piece.length == self.capacity:
            return [piece]
        closed = None
        at = bisect_left(self._by_room, (piece.length, -1))
        if at < len(self._by_room):
            room, chosen = self._by_room.pop(at)
            if room == piece.length:
                return [*self._pieces.pop(chosen), piece]
        else:
            if len(self._by_room) == self.most:
                closed = self._pieces.pop(self._by_room.pop(0)[1])
            room, chosen = self.capacity, self._opened
            self._opened += 1
            self._pieces[chosen] = []
        self._pieces[chosen].append(piece)
        insort(self._by_room, (room - piece.length, chosen))
        return closed

    def rest(self) -> Iterator[list[Piece]]:
        yield from self._pieces.values()


def pieces_of(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Piece]:
    """The document cut into full sequences and a shorter last piece."""
    step = capacity * ID_BYTES
    for at in range(0, len(ids), step):
        yield Piece(doc_id, at // ID_BYTES, len(ids) // ID_BYTES, ids[at : at + step])


def _row(sequence_id: int, pieces: Iterable[Piece]) -> dict:
    placed, offset = [], 0
    for p in pieces:
        placed.append({"doc_id": p.doc_id, "start": p.start, "length": p.length, "offset": offset, "doc_tokens": p.doc_tokens})
        offset += p.length
    return {"sequence_id": sequence_id, "n_tokens": offset, "ids": b"".join(p.ids for p in pieces), "pieces": placed}


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 128) -> Iterator[pa.RecordBatch]:
    waiting: list[dict] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


def _merge(rows: list[dict], capacity: int) -> list[dict]:
    """The pieces of open sequences packed again, longest first; the old sequences if that needs no fewer."""
    pieces = [
        Piece(p["doc_id"], p["start"], p["doc_tokens"], r["ids"][p["offset"] * ID_BYTES : (p["offset"] + p["length"]) * ID_BYTES])
        for r in rows
        for p in r["pieces"]
    ]
    pieces.sort(key=lambda p: -p.length)
    packed = OpenSequences(capacity, len(pieces) + 1)
    merged = [full for p in pieces if (full := packed.add(p))] + list(packed.rest())
    if len(merged) >= len(rows):
        return rows
    return [_row(r["sequence_id"], m) for r, m in zip(rows, merged)]


def pack_tokens(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per sequence of at most ``capacity`` tokens: its tokens, and which part of which document is where.

    ``ids`` holds little-endian 32-bit token numbers. Every document ends with token 2, so a NULL, empty or blank text
    is a piece of one token. Documents longer than a sequence are cut; all others stay whole. Only ``doc_id``
    and ``text`` are read; repeated rows are packed each time, and a NULL ``doc_id`` stays NULL. A repeated
    run over the same files gives the same sequences.
    """
    end = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
    schema = _SEQUENCE.append(pa.field("closed", pa.bool_()))
    run = uuid.uuid4().hex

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_file, run)
        packed = OpenSequences(capacity, open_sequences)
        first_id = TaskContext.get().partitionId() << 32

        def contents() -> Iterator[tuple[bool, list[Piece]]]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    for piece in pieces_of(doc_id.as_py(), tokenizer.ids(text.as_py() or "") + end, capacity):
                        if closed := packed.add(piece):
                            yield True, closed
            for left in packed.rest():
                yield False, left

        yield from _batches((_row(first_id + i, c) | {"closed": closed} for i, (closed, c) in enumerate(contents())), schema)

    def merge(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(_merge(table.sort_by("sequence_id").to_pylist(), capacity), _SEQUENCE)

    first = tables.stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, f"{SEQUENCE_TYPES}, closed boolean"), "token-sequences")
    left = first.where("NOT closed").drop("closed")
    groups = left.count() // MERGED_TOGETHER + 1
    merged = left.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("together")).applyInArrow(merge, SEQUENCE_TYPES)
    return first.where("closed").drop("closed").unionByName(merged)


def token_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every token of the stored documents lies in sequences of 4,096: one row per piece, with a checksum of its tokens.

    Without ``tokenizer_file`` the vocabulary ``word_bpe_49k.json`` in the folder of the environment variable ``TOKENIZER_DIR`` is used.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences = pack_tokens(tables.read(spark, tables_dir, "documents"), file)
    ids = F.substring("ids", (F.col("offset") * ID_BYTES + 1).cast("int"), (F.col("length") * ID_BYTES).cast("int"))
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.select("doc_id", "start", "length", F.crc32(ids).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
