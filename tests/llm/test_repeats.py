"""Repeated lines, near duplicates and fingerprints on small texts, against brute force."""

from __future__ import annotations

import random

import pytest

from bidlens.llm import near_duplicates, repeated_lines, spot_signatures

LONG = " ".join(f"word{i}" for i in range(30))
OTHER = " ".join(f"other{i}" for i in range(26))


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_later_runs_of_lines_go(spark):
    rows = [
        (1, f"one\n{LONG}\ntwo"),
        (2, f"three\n{LONG}\nfour"),
        (3, LONG),
        (4, f"{OTHER}\nmiddle\n{OTHER}"),
        (5, "short line\nshort line"),
        (6, "\n".join(LONG.split())),
        (7, "x\n" + "\n".join(LONG.split()) + "\n\ny"),
        (8, None),
        (9, ""),
        (None, LONG),
    ]
    docs = _docs(spark, rows).selectExpr("*", "'kept' AS removed_runs", "1 AS line")
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert got == {
        1: rows[0][1], 2: "three\nfour", 3: "", 4: f"{OTHER}\nmiddle", 5: rows[4][1], 6: rows[5][1], 7: "x\n\ny", 8: None, 9: "", None: "",
    }
    assert repeated_lines.without_repeated_lines(docs.limit(0)).count() == 0


def _without_runs(rows, least=24):
    """Every run of ``least`` words that an earlier place has line for line, found by comparing all places."""
    texts = [(d, text.split("\n")) for d, text in rows]
    left = {}
    for at, (doc_id, lines) in enumerate(texts):
        gone = set()
        for i in range(len(lines)):
            for other, (_, earlier) in enumerate(texts[: at + 1]):
                for j in range(len(earlier) if other < at else i):
                    n = 0
                    while i + n < len(lines) and j + n < len(earlier) and lines[i + n] == earlier[j + n]:
                        n += 1
                    if sum(len(x.split()) for x in lines[i : i + n]) >= least:
                        gone.update(range(i, i + n))
        left[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return left


def test_lines_beside_a_repeated_run_stay(spark):
    draw = random.Random(5)
    common = [" ".join(f"c{i}w{k}" for k in range(draw.choice([1, 4, 11, 13, 30]))) for i in range(9)]
    rows = [(1, f"{LONG}\none"), (2, f"two\n{OTHER}\nfrequent line"), (3, f"frequent line\n{LONG}\nfrequent line\nthree")]
    rows += [(i, "\n".join(draw.choices(common, k=draw.randrange(1, 14)))) for i in range(4, 40)]
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(_docs(spark, rows)).collect()}
    assert got[3] == "frequent line\nfrequent line\nthree"
    assert got == _without_runs(rows)


def _groups(rows, similar=85):
    sets = []
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets.append((doc_id, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    leader = list(range(len(sets)))

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similar * len(a | b):
                leader[find(i)] = find(j)
    return {d: (len(s), min(sets[j][0] for j in range(len(sets)) if find(j) == find(i))) for i, (d, s) in enumerate(sets)}


def test_groups_match_all_pairs(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, "two words"), (3, "Two  words"), (4, "two words more")]
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([9, 40, 150, 600]))
        for _ in range(9):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows), " ".join(copy)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.grouped(_docs(spark, rows)).collect()}
    assert got == _groups(rows)


@pytest.mark.parametrize("most_edits", [5, 14])
def test_groups_among_edited_copies_of_one_text(spark, most_edits):
    draw = random.Random(most_edits)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(120):
        copy = list(base)
        for _ in range(draw.randrange(1, most_edits)):
            copy[draw.randrange(len(copy))] = f"e{draw.randrange(40)}"
        rows.append((i, " ".join(copy)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.grouped(_docs(spark, rows)).collect()}
    assert got == _groups(rows)


def test_groups_at_a_lower_similarity(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    rows = []
    # Four and five shingles: whether they share three neighbouring hashes depends on the words.
    for _ in range(40):
        base = draw.sample(words, 9)
        rows += [(len(rows), " ".join(base)), (len(rows) + 1, " ".join(base[:8]))]
    for _ in range(30):
        base = draw.sample(words, 200)
        for edits in range(4, 7):
            copy = list(base)
            for k in range(edits):
                copy[10 + 30 * k] = "edited"
            rows.append((len(rows), " ".join(copy)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.grouped(_docs(spark, rows), similar=80).collect()}
    assert got == _groups(rows, 80) != _groups(rows, 85)
    with pytest.raises(ValueError):
        near_duplicates.grouped(_docs(spark, rows), similar=79)


def test_one_document_of_each_group_stays(spark):
    # Without words there is nothing to repeat: 4 and 5 stay.
    docs = _docs(spark, [(1, LONG), (2, LONG), (2, LONG), (3, OTHER), (4, None), (5, ""), (None, LONG)])
    assert sorted(r.doc_id for r in near_duplicates.one_of_each(docs).collect()) == [1, 3, 4, 5]
    assert near_duplicates.one_of_each(docs.limit(0)).count() == 0


def test_next_text_follows_the_ids(spark, monkeypatch):
    monkeypatch.setattr(spot_signatures, "DOCS_PER_RANGE", 7)
    rows = [(i * i, f"text {i}") for i in range(50)]
    got = {r.text: r.next_text for r in spot_signatures.with_next_text(_docs(spark, rows)).collect()}
    assert got == {f"text {i}": f"text {(i + 1) % 50}" for i in range(50)}
    odd = spot_signatures.with_next_text(_docs(spark, [(None, None), (1, "a"), (1, "b")])).collect()
    assert sorted((r.text, r.next_text) for r in odd) == [("", "a"), ("a", "b"), ("b", "")]
    assert spot_signatures.with_next_text(_docs(spark, [])).count() == 0


@pytest.mark.parametrize("text", ["", "the", "word", f"the {LONG}", "the cat and the dog in the house of a friend " * 3])
def test_fingerprints_survive_as_text(text):
    found = spot_signatures.signatures(text)
    assert (spot_signatures.from_text(spot_signatures.as_text(found)) == found).all()
    assert spot_signatures.likeness(found, found) == 1.0 and (len(found) > 0) == bool(text)


def test_half_a_list_matches_after_prose_replaced_the_rest():
    dishes = [f"dish{i}" for i in range(100)]
    prose = " ".join(f"the cat{i} and a dog{i}" for i in range(10))
    whole, edited = (spot_signatures.signatures(t) for t in (" ".join(dishes), " ".join(dishes[:50]) + " " + prose))
    assert spot_signatures.likeness(whole, edited) > 0.3


def test_texts_that_end_in_an_anchor_differ():
    assert spot_signatures.as_text(spot_signatures.signatures("left the")) != spot_signatures.as_text(spot_signatures.signatures("right the")) != ""
