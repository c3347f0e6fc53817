"""App dictionary loading, publishing and the three app-name lookups."""

from __future__ import annotations

import datetime as dt

import pytest

from bidlens.operators import app_names
from bidlens.plans.dictionaries import merge_app_store
from bidlens.sources.side_inputs import app_dictionary, read_text_lines, stop_word_set

# Made-up dictionary export lines (number, name, category, package, appid, ...), some
# deliberately short or repeated.
DICT_LINES = [
    "x\tNews\tx\tx\ta1",
    "x\tGame\tx\tx\ta2\textra",
    "x\tShort\tx\ta9",
    "x\t\tx\tx\ta3",
    "x\tNewsV2\tx\tx\ta1",
]

EVENTS = [
    ("s1", "a1", ""),
    ("s2", "a2", "Own"),
    ("s3", "zz", "Own"),
    ("s4", "zz", ""),
    ("s5", "a3", ""),
    ("s6", "", ""),
]

# sessionid -> (standard, as written, for tagging)
EXPECTED = {
    "s1": ("NewsV2", "", "NewsV2"),
    "s2": ("Own", "Game", "Own"),
    "s3": ("Own", "unknow", "Own"),
    "s4": ("unknow", "", "zz"),
    "s5": ("", "", ""),
    "s6": ("unknow", "", None),
}


@pytest.fixture(scope="module")
def dictionary(spark):
    lines = spark.createDataFrame(list(enumerate(DICT_LINES, start=1)), "line_no long, value string")
    return app_dictionary(lines)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, "sessionid string, appid string, appname string")


def test_dictionary_later_line_wins(dictionary):
    assert {r.appid: r.dict_name for r in dictionary.collect()} == {"a1": "NewsV2", "a2": "Game", "a3": ""}


def test_dictionary_from_text_files(spark, scratch, tmp_path):
    path = tmp_path / "dict.txt"
    path.write_text("\n".join(DICT_LINES) + "\n", encoding="utf-8")
    lines = read_text_lines(spark, str(path))
    got = {r.appid: r.dict_name for r in app_dictionary(lines, "line_order").collect()}
    assert got == {"a1": "NewsV2", "a2": "Game", "a3": ""}


@pytest.mark.parametrize("position,rules", [(0, app_names.STANDARD), (1, app_names.AS_WRITTEN)])
def test_dictionary_lookup(events, dictionary, position, rules):
    got = {r.sessionid: r.app_name for r in app_names.with_app_name(events, dictionary, rules).collect()}
    assert got == {k: v[position] for k, v in EXPECTED.items()}


def test_lookup_for_tagging(events, dictionary):
    got = {r.sessionid: r.app_name for r in app_names.with_app_name_or_id(events, dictionary).collect()}
    assert got == {k: v[2] for k, v in EXPECTED.items()}


def test_stored_lookup_misses_are_null(spark, events, dictionary):
    store = dictionary.withColumnRenamed("dict_name", "app_name")
    got = {r.sessionid: r.app_name for r in app_names.with_stored_app_name(events, store).collect()}
    expected = {k: (None if v[0] == "unknow" else v[0]) for k, v in EXPECTED.items()}
    assert got == expected


def test_publish_keeps_absent_apps_and_is_idempotent(spark, dictionary):
    then = dt.datetime(2026, 1, 1)
    store = spark.createDataFrame(
        [("a1", "Old", then), ("a7", "Kept", then)], "appid string, app_name string, updated_at timestamp"
    )
    once = merge_app_store(store, dictionary)
    assert {r.appid: r.app_name for r in once.collect()} == {
        "a1": "NewsV2", "a2": "Game", "a3": "", "a7": "Kept"
    }
    frozen = once.collect()
    again = merge_app_store(spark.createDataFrame(frozen, once.schema), dictionary).collect()
    assert sorted(again) == sorted(frozen)


def test_stop_word_set_is_verbatim(spark):
    words = spark.createDataFrame([("the",), ("The",), (" the",), ("",), ("the",)], "word string")
    assert sorted(r.word for r in stop_word_set(words).collect()) == ["", " the", "The", "the"]
