"""Token sequences against tokenizing whole texts, with every token in exactly one piece."""

from __future__ import annotations

import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlens.llm import online_packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no vocabulary")


@pytest.fixture(scope="module")
def whole_text_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_give_the_tokens_of_the_whole_text(whole_text_ids):
    tokenizer = online_packing.WordTokenizer(TOKENIZER)

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \t\n\r\x0b\x0c\x1c\x85\xa0́'sΣİ中é")), max_size=40))
    def check(text):
        ids = tokenizer.ids(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == whole_text_ids(text)

    check()


def test_every_token_is_in_one_piece(spark, whole_text_ids):
    texts = [None, "", " \n", *[("word%d, don't " % i) * (i % 23) for i in range(300)], "long text " * 900, "same text", "same text"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string").repartition(7)
    rows = online_packing.pack_tokens(docs, TOKENIZER, capacity=256, open_sequences=4).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    pieces: dict[int, list] = {}
    for row in rows:
        at = 0
        ids = struct.unpack(f"<{row['n_tokens']}I", row["ids"])
        assert len(ids) <= 256
        for p in row["pieces"]:
            assert p["offset"] == at
            at += p["length"]
            pieces.setdefault(p["doc_id"], []).append((p["start"], p["doc_tokens"], ids[p["offset"] : at]))
        assert at == row["n_tokens"]
    for doc_id, text in enumerate(texts):
        want = [*whole_text_ids(text), 2]
        own = sorted(pieces[doc_id])
        assert [i for _, _, ids in own for i in ids] == want
        assert all(want[start : start + len(ids)] == list(ids) and total == len(want) for start, total, ids in own)
        assert len(own) == -(-len(want) // 256)
    total = sum(r["n_tokens"] for r in rows)
    assert total > 0.95 * 256 * len(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert online_packing.pack_tokens(docs, TOKENIZER).count() == 0
