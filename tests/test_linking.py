"""Person linking equals a brute-force union-find over the same device IDs."""

from __future__ import annotations

import os
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidlens.operators import linking
from bidlens.operators.identity import ID_PREFIXES
from bidlens.sources import tables


def _java_blank(text) -> bool:
    """NULL, or only characters the JVM counts as white space (no-break spaces are not)."""
    if text is None:
        return True
    controls = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"

    def space(ch):
        if ch in "\u00a0\u2007\u202f":
            return False
        return ch in controls or unicodedata.category(ch) in ("Zs", "Zl", "Zp")

    return all(space(ch) for ch in text)


def brute_force_persons(path: str) -> dict[str, str]:
    table = pq.read_table(path, columns=[c for c, _ in ID_PREFIXES]).to_pylist()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in table:
        keys = [p + row[c] for c, p in ID_PREFIXES if not _java_blank(row[c])]
        for k in keys:
            parent.setdefault(k, k)
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[str, list[str]] = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    return {k: min(members) for members in groups.values() for k in members}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_linked_keys_match_union_find(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    got = {r.user_key: r.person_key for r in linking.linked_user_keys(tables.bid_log(spark, tables_dir)).collect()}
    assert got == brute_force_persons(tables.table_path(tables_dir, tables.BID_LOG))


def test_long_chain_and_hot_node(spark):
    # A path IM:a0 - MC:b0 - IM:a1 - MC:b1 - ... of made-up IDs, and one placeholder IMEI
    # shared by many devices.
    rows = [(f"a{i:03d}", f"b{i:03d}") for i in range(40)] + [(f"a{i + 1:03d}", f"b{i:03d}") for i in range(40)]
    rows += [("000000000000000", f"x{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "imei string, mac string")
    for c, _ in ID_PREFIXES:
        if c not in ("imei", "mac"):
            df = df.withColumn(c, F.lit(""))
    got = {r.user_key: r.person_key for r in linking.linked_user_keys(df).collect()}
    chain = {f"IM:a{i:03d}" for i in range(41)} | {f"MC:b{i:03d}" for i in range(40)}
    assert {got[k] for k in chain} == {"IM:a000"}
    hot = {"IM:000000000000000"} | {f"MC:x{i:03d}" for i in range(200)}
    assert {got[k] for k in hot} == {"IM:000000000000000"}


def test_blank_ids_are_not_nodes(spark):
    df = spark.createDataFrame([(" ", "\u3000", "z")], "imei string, mac string, idfa string")
    for c, _ in ID_PREFIXES:
        if c not in ("imei", "mac", "idfa"):
            df = df.withColumn(c, F.lit(None).cast("string"))
    assert [tuple(r) for r in linking.linked_user_keys(df).collect()] == [("ID:z", "ID:z")]
