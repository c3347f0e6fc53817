"""Url rules against a plain matcher; sharding and packing as exact round trips."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from bidlens.llm import packing, sharding, url_rules

URLS = [
    "http://WWW.Example.com/en/1?q", "https://example.com/en/", "https://a.b.example.com/fr#x", "http://notexample.com/en/", "http://x.net/es/1",
    "http://net/fr/", "http://com", "ftp://host", "no scheme", "", None, "http:///p", "http://example.com/en/", "http://example.com/en/",
]


def _plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        path = slash + path
        host = host.lower()
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_rules_match_like_a_plain_scan(spark):
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(URLS)], "page_id long, url string, Verdict string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(url_rules.PAGE_RULES, url_rules.RULE_SCHEMA)).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: _plain(u, url_rules.PAGE_RULES) for i, u in enumerate(URLS)}
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame([], url_rules.RULE_SCHEMA)).count() == 0
    odd = spark.createDataFrame([(None, "/", "block"), ("com", None, "block"), ("com", "/", None), ("com", "", "allow")], url_rules.RULE_SCHEMA)
    assert {r.verdict for r in url_rules.judge_urls(pages.where("url LIKE '%.com%'"), odd).collect()} == {"block"}


def test_transfers_move_no_more_than_the_surplus():
    flow = sharding.cheapest_transfers([10, 0, 2], [4.0, 4.0, 4.0])
    assert sum(n for (i, j), n in flow.items() if i != j) == 6
    assert [sum(n for (_, j), n in flow.items() if j == k) for k in range(3)] == [4, 4, 4]


def test_shards_are_equal_and_slots_have_no_gaps(spark):
    rows = [(k * 7919, 1 + k % 97, k % 3) for k in range(3000)] + [(5, 40, 0)] * 4
    items = spark.createDataFrame(rows, "key long, size long, old_shard int")
    placed = sharding.reshard(items, 4).collect()
    slots, sizes = defaultdict(list), Counter()
    for r in placed:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert len(placed) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 160
    assert sharding.reshard(items.limit(0), 4).count() == 0


def test_blocks_follow_the_cheapest_transfers():
    blocks = [(i, k, 1 + (k * 37 + i) % 50) for i, n in enumerate([900, 40, 0, 300, 10]) for k in range(n)]
    old = [sum(size for i, _, size in blocks if i == shard) for shard in range(5)]
    sent = Counter()
    for (i, _, size), j in zip(blocks, sharding.place_blocks(blocks, 5)):
        sent[i, j] += size
    flow = sharding.cheapest_transfers(old, [sum(old) / 5] * 5)
    assert all(abs(sent[pair] - flow.get(pair, 0)) <= 50 for pair in {*sent, *flow})


def test_changed_shards_are_written_and_hold_every_document(spark, tmp_path):
    texts = [None, "", "é ü", *["word " * (i % 40) for i in range(500)]]
    docs = spark.createDataFrame([(i, t, "web" if i % 5 else None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    before = spark.conf.get("bidlens.output.dir")
    spark.conf.set("bidlens.output.dir", str(tmp_path / "out"))
    try:
        rows = sharding.equal_byte_shards(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("bidlens.output.dir", before)
    (folder,) = (tmp_path / "out" / "document-shards").iterdir()
    stored = spark.read.parquet(str(folder)).collect()
    assert {(r.doc_id, r.text, r.shard, r.slot) for r in stored} == {(r.doc_id, texts[r.doc_id], r.shard, r.slot) for r in rows}
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))


def test_unchanged_shards_keep_their_files(spark, tmp_path):
    rows = [(1, "a", 0, 0), (2, "b", 0, 1), (3, "c", 2, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old_shard int, shard int")
    assert sorted(map(tuple, sharding.write_changed_shards(docs, str(tmp_path / "new")).select(docs.columns).collect())) == rows
    assert {f.name for f in (tmp_path / "new").glob("shard=*")} == {"shard=0", "shard=1"}


@pytest.mark.parametrize("sizes", [[], [1], [4096], [4000, 100, 96, 3, 3, 250], [7] * 1000])
def test_best_fit_places_each_item_once(sizes):
    bins = packing.best_fit(sizes, packing.LENGTH_COSTS)
    assert sorted(i for _, items in bins for i in items) == list(range(len(sizes)))
    for capacity, items in bins:
        used = sum(sizes[i] for i in items)
        assert used <= capacity and not [c for c in packing.LENGTH_COSTS if used <= c < capacity]


def test_packing_restores_every_text(spark):
    texts = {1: "a  b\tc ", 2: "long " * 9001 + "end\n", 3: "", 4: None, 5: " \n ", 6: "é ü", 7: "é ü"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, capacity string")
    pieces = defaultdict(list)
    for row in packing.pack_documents(docs, separator="\u0000").collect():
        assert row.n_words == sum(p.n_words for p in row.pieces) <= row.capacity
        for piece, text in zip(row.pieces, row.text.split("\u0000")):
            pieces[piece.doc_id].append((piece.first_word, text))
    assert {i: "".join(t for _, t in sorted(p)) for i, p in pieces.items()} == {i: t for i, t in texts.items() if t and t.strip()}
    assert packing.pack_documents(docs.limit(0)).count() == 0
