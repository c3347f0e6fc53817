"""Tags and user profiles on a hand-worked set of events."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidlens.operators import profiles, tags
from bidlens.schema import EVENT_SCHEMA
from bidlens.sources.side_inputs import app_dictionary

# Made-up dictionary export lines for the test.
DICT_LINES = [
    "x\tNews\tx\tx\ta1",
    "x\tGame\tx\tx\ta2\textra",
    "x\tShort\tx\ta9",
    "x\t\tx\tx\ta3",
    "x\tNewsV2\tx\tx\ta1",
]

# Device IDs and values are made up for the test.
EVENTS = [
    {"sessionid": "e1", "imei": "111", "mac": "aa", "adspacetype": 3, "adspacetypename": "banner",
     "adplatformproviderid": 100, "appid": "a1", "client": 1, "networkmannername": "4G",
     "ispname": "移动", "keywords": "言情剧|言情剧|ab|the|abcdefgh",
     "provincename": "浙江省", "cityname": "杭州市"},
    {"sessionid": "e2", "imei": "111", "adspacetype": 12, "adplatformproviderid": 100, "appid": "zz",
     "client": 1, "networkmannername": "Wifi", "keywords": "abcdefg|", "provincename": "浙江省"},
    {"sessionid": "e3", "imei": " ", "mac": "aa", "adspacetype": 9, "appid": "a2", "appname": "Own",
     "client": 2, "networkmannername": "wifi", "ispname": "电信", "keywords": "car|car"},
    {"sessionid": "e4", "adspacetype": 1},
    {"sessionid": "e5", "imei": " ", "adspacetype": 1},
    {"sessionid": "e6", "androididsha1": "ff", "adspacetype": 0},
]

EXPECTED = {
    "IM:111": {"APPNewsV2": 1, "APPzz": 1, "CN100": 2, "D00010001": 2, "D00020002": 2,
               "D00020005": 1, "D00030001": 1, "D00030004": 1, "Kabcdefg": 1, "K言情剧": 2,
               "LC03": 1, "LC12": 1, "LNbanner": 1, "ZC杭州市": 1, "ZP浙江省": 2},
    "MC:aa": {"APPOwn": 1, "CN0": 1, "D00010002": 1, "D00020001": 1, "D00030003": 1,
              "Kcar": 2, "LC09": 1},
    "SHAOD:ff": {"CN0": 1, "D00010004": 1, "D00020005": 1, "D00030004": 1},
}


def _event_row(values: dict) -> tuple:
    defaults = {"string": "", "int": 0, "double": 0.0}
    row = []
    for field in EVENT_SCHEMA.fields:
        kind = field.dataType.simpleString()
        row.append(values.get(field.name, defaults[kind]))
    return tuple(row)


@pytest.fixture(scope="module")
def inputs(spark):
    events = spark.createDataFrame([_event_row(e) for e in EVENTS], EVENT_SCHEMA)
    lines = spark.createDataFrame(list(enumerate(DICT_LINES, start=1)), "line_no long, value string")
    stop = spark.createDataFrame([("the",)], "word string")
    return events, app_dictionary(lines), stop


def _as_dict(rows):
    out: dict = {}
    for r in rows:
        out.setdefault(r.user_key, {})[r.tag] = r.weight
    return out


def test_profiles_standard(inputs):
    events, dictionary, stop = inputs
    got = profiles.user_profiles(tags.event_tags(events, dictionary, stop)).collect()
    assert _as_dict(got) == EXPECTED


def test_profiles_as_written_lose_slot_type(inputs):
    events, dictionary, stop = inputs
    got = profiles.user_profiles(tags.event_tags(events, dictionary, stop, tags.AS_WRITTEN)).collect()
    expected = {u: {t: w for t, w in d.items() if not t.startswith("LC")} for u, d in EXPECTED.items()}
    assert _as_dict(got) == expected


def test_each_identified_event_has_one_channel_and_device_tag(inputs):
    events, dictionary, stop = inputs
    rows = tags.event_tags(events, dictionary, stop).collect()
    for prefix in ["CN", "D0001", "D0002", "D0003"]:
        assert sum(1 for r in rows if r.tag.startswith(prefix)) == 4


def test_slot_type_padding(spark):
    df = spark.createDataFrame([("a", 3), ("b", 12), ("c", 123), ("d", 0), ("e", -1), ("f", None)],
                               "sessionid string, adspacetype int")
    got = {r.sessionid: r.tag for r in tags.tags_by_rule(df, "slot_type").collect()}
    assert got == {"a": "LC03", "b": "LC12", "c": "LC123"}


def test_keyword_rule_lengths_and_stop_words(spark):
    # One supplementary character counts as two code units.
    df = spark.createDataFrame([("a", "ab|abc|abcdefg|abcdefgh| abc|The|the|😀a|😀😀|||")], "sessionid string, keywords string")
    stop = spark.createDataFrame([("the",)], "word string")
    got = sorted(r.tag for r in tags.tags_by_rule(df, "keywords", stop_words=stop).collect())
    assert got == sorted(["Kabc", "Kabcdefg", "K abc", "KThe", "K😀a", "K😀😀"])


def test_nested_lines_and_top_tags(inputs):
    events, dictionary, stop = inputs
    prof = profiles.user_profiles(tags.event_tags(events, dictionary, stop))
    nested = {r.user_key: dict(r.tags) for r in profiles.nested_profiles(prof).collect()}
    assert nested == EXPECTED
    lines = {r.line for r in profiles.profile_lines(prof).collect()}
    assert "SHAOD:ff,CN0,1,D00010004,1,D00020005,1,D00030004,1" in lines
    top = profiles.top_tags(prof).where(F.col("user_key") == "IM:111").orderBy("rank").collect()
    assert [(r.rank, r.tag, r.weight) for r in top] == [
        (1, "CN100", 2), (2, "D00010001", 2), (3, "D00020002", 2), (4, "K言情剧", 2), (5, "ZP浙江省", 2)
    ]


def test_audience_sizes(inputs):
    events, dictionary, stop = inputs
    prof = profiles.user_profiles(tags.event_tags(events, dictionary, stop))
    sizes = {r.tag: (r.users, r.total_weight) for r in profiles.tag_audience_sizes(prof).collect()}
    assert sizes["CN0"] == (2, 2)
    assert sizes["CN100"] == (1, 2)
    assert sum(u for u, _ in sizes.values()) == prof.count()
