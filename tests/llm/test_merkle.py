"""The Merkle tree and its proofs against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from bidlens.llm import merkle

TYPES = "doc_id bigint, lang string, text string"


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree: list[list[str]], i: int) -> list[str]:
    found = []
    for level in tree[:-1]:
        found += level[i ^ 1 : (i ^ 1) + 1]
        i >>= 1
    return found


def rows_in_order(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    ordered = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    trees: dict[str | None, list[tuple]] = {}
    for row in ordered:
        trees.setdefault(row[1], []).append(row)
    return trees


@pytest.fixture
def rows() -> list[tuple]:
    found = [(i * 7 % 101, "hot", f"text {i}") for i in range(101)]
    return [*found, (5, "é", "ü"), (1, None, "a"), (2, None, None), (None, "z", ""), (3, "one", "b"), (3, "one", "b"), (3, "one", "c")]


@pytest.mark.parametrize("block_levels", [2, 12])
def test_proofs_equal_plain_python(spark, monkeypatch, rows, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    trees = rows_in_order(rows)
    subtrees = [levels([leaf(r) for r in own]) for own in trees.values()]
    top = levels([t[-1][0] for t in subtrees])
    want = [
        (row[0], leaf(row), tree[-1][0], top[-1][0], joined(*siblings(tree, i), *siblings(top, k)), row[2] != "text 9")
        for k, (tree, own) in enumerate(zip(subtrees, trees.values()))
        for i, row in enumerate(own)
    ]
    docs = spark.createDataFrame(rows, TYPES).repartition(5)
    changed = F.when(F.col("text") == "text 9", "forged").otherwise(F.col("text"))  # one row is forged on purpose
    manifest = merkle.build(docs, merkle.row_digest(*docs.columns), "lang", "doc_id", ["doc_id"], merkle.row_digest("doc_id", "lang", changed))
    got = merkle.proofs(manifest).select("row.doc_id", "digest", "subroot", "root", "proof_sha256", "verified").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_a_few_rows_are_proved_with_the_fewest_nodes(spark, rows):
    docs = spark.createDataFrame(rows, TYPES)
    manifest = merkle.build(docs, merkle.row_digest(*docs.columns), "lang", "doc_id", ["doc_id", "lang"])
    everything = {(r["tree"], r["position"]): r["proof_sha256"] for r in merkle.proofs(manifest).collect()}
    few = merkle.proofs(manifest, manifest.leaves.where("row.lang = 'hot' AND row.doc_id IN (3, 4, 90)")).collect()
    assert len(few) == 3 and all(r["verified"] and r["proof_sha256"] == everything[r["tree"], r["position"]] for r in few)
    assert list(merkle.missing_nodes([2, 3, 6], 8)) == [(0, 7), (1, 0), (1, 2)]
    assert list(merkle.missing_nodes(range(5), 5)) == []


def test_no_rows_and_a_single_row(spark):
    docs = spark.createDataFrame([(1, "en", "a")], TYPES)
    prove = lambda d: merkle.proofs(merkle.build(d, merkle.row_digest("text"), "lang", "doc_id", ["doc_id"])).collect()
    assert prove(docs.where("false")) == []
    (only,) = prove(docs)
    assert only["root"] == only["subroot"] == only["digest"] == leaf(("a",)) and only["verified"] and only["proof_sha256"] == joined()
