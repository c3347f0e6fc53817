"""Weighted tags that describe an ad event, and the per-user tag rows built from them.

Each rule reads a few columns of one event and yields at most one tag, except the
keyword rule, which yields one tag per qualifying keyword. The weight is 1 except for
the 4G network tag, which weighs 2. Tag text is a prefix followed by the value.

``event_tags`` applies every rule in a single pass over the events: the single-valued
tags and the keyword segments go into one array, one ``posexplode`` turns it into rows,
and stop words are removed by a broadcast anti-join on the keyword. All of it is
built-in expressions, so it runs inside whole-stage codegen without Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import not_blank, utf16_length
from bidlens.operators.app_names import with_app_name_or_id
from bidlens.operators.identity import identified_events

STANDARD = "standard"
AS_WRITTEN = "as_written"

# Operating-system code -> tag; any other code, NULL included, gets OS_OTHER.
OS_TAGS = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"

# Network type name (matched case-sensitively) -> tag; anything else gets NETWORK_OTHER.
NETWORK_TAGS = {"wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"

# Carrier name -> tag (China Mobile, China Unicom, China Telecom); others get CARRIER_OTHER.
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

# Tags whose weight is not 1: the 4G network tag counts double.
TAG_WEIGHTS = {"D00020002": 2}

# Keyword segments of this many UTF-16 code units qualify as tags.
KEYWORD_MIN_LENGTH = 3
KEYWORD_MAX_LENGTH = 7
KEYWORD_SEPARATOR = "|"

# Rule names in the order their tags are listed for an event.
RULES = [
    "slot_type",
    "slot_name",
    "channel",
    "app",
    "os",
    "network",
    "carrier",
    "keywords",
    "province",
    "city",
]


def _code_table(column: str, table: dict, other: str) -> Column:
    expr = None
    for value, tag in table.items():
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, tag) if expr is None else expr.when(cond, tag)
    return expr.otherwise(F.lit(other))


def _prefixed_if_not_blank(prefix: str, column: str) -> Column:
    return F.when(not_blank(column), F.concat(F.lit(prefix), F.col(column)))


def slot_type_tag() -> Column:
    """``LC`` + the ad-slot type code, zero-padded to two digits; none for 0, negative or NULL."""
    code = F.col("adspacetype")
    return F.when(code > 0, F.format_string("LC%02d", code))


def slot_name_tag() -> Column:
    """``LN`` + the ad-slot type name when it is not blank."""
    return _prefixed_if_not_blank("LN", "adspacetypename")


def channel_tag() -> Column:
    """``CN`` + the channel ID; NULL counts as 0."""
    channel = F.coalesce(F.col("adplatformproviderid"), F.lit(0))
    return F.concat(F.lit("CN"), channel.cast("string"))


def app_tag() -> Column:
    """``APP`` + the tagging app name (see ``with_app_name_or_id``), when there is one."""
    return F.concat(F.lit("APP"), F.col("app_name"))


def os_tag() -> Column:
    """OS code 1, 2 or 3 to its tag; every other code, NULL included, to the fallback tag."""
    return _code_table("client", OS_TAGS, OS_OTHER)


def network_tag() -> Column:
    """Network type name to its tag, case-sensitively; anything else to the fallback tag."""
    return _code_table("networkmannername", NETWORK_TAGS, NETWORK_OTHER)


def carrier_tag() -> Column:
    """Carrier name to its tag; anything else, '' and NULL included, to the fallback tag."""
    return _code_table("ispname", CARRIER_TAGS, CARRIER_OTHER)


def province_tag() -> Column:
    """``ZP`` + the province name when it is not blank."""
    return _prefixed_if_not_blank("ZP", "provincename")


def city_tag() -> Column:
    """``ZC`` + the city name when it is not blank."""
    return _prefixed_if_not_blank("ZC", "cityname")


SINGLE_TAG_RULES = {
    "slot_type": slot_type_tag,
    "slot_name": slot_name_tag,
    "channel": channel_tag,
    "app": app_tag,
    "os": os_tag,
    "network": network_tag,
    "carrier": carrier_tag,
    "province": province_tag,
    "city": city_tag,
}


def tag_weight(tag: Column) -> Column:
    """Weight of a single-valued tag: 1 unless listed in ``TAG_WEIGHTS``."""
    weight = F.lit(1)
    for name, w in TAG_WEIGHTS.items():
        weight = F.when(tag == name, F.lit(w)).otherwise(weight)
    return weight


def keyword_segments() -> Column:
    """The ``keywords`` list split at every '|', empty segments kept; [] for NULL."""
    return F.coalesce(
        F.split(F.col("keywords"), "\\" + KEYWORD_SEPARATOR, -1),
        F.array().cast("array<string>"),
    )


def rules_for(rules: str) -> list[str]:
    """Rule names of a rule set; the profile job as written loses the slot-type tag."""
    if rules == STANDARD:
        return list(RULES)
    if rules == AS_WRITTEN:
        return [r for r in RULES if r != "slot_type"]
    raise ValueError(f"unknown rules {rules!r}")


def _tag_rows(events: DataFrame, keys: Sequence[str], rule_names: Sequence[str]) -> DataFrame:
    """``(*keys, tag, weight, word)`` per tag; ``word`` is the keyword, NULL for other tags."""
    single = [SINGLE_TAG_RULES[r]() for r in rule_names if r != "keywords"]
    items = F.array(*single) if single else F.array().cast("array<string>")
    if "keywords" in rule_names:
        items = F.concat(items, keyword_segments())
    n_single = len(single)
    exploded = events.select(*keys, F.posexplode(items).alias("pos", "item")).where(
        F.col("item").isNotNull()
    )
    is_word = F.col("pos") >= n_single
    length = utf16_length("item")
    qualifies = ~is_word | length.between(KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH)
    return exploded.where(qualifies).select(
        *keys,
        F.when(is_word, F.concat(F.lit("K"), F.col("item"))).otherwise(F.col("item")).alias("tag"),
        F.when(is_word, F.lit(1)).otherwise(tag_weight(F.col("item"))).alias("weight"),
        F.when(is_word, F.col("item")).alias("word"),
    )


def _drop_stop_words(tag_rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    stop = stop_words.select(F.col("word").alias("_stop"))
    kept = tag_rows.join(stop, tag_rows["word"] == stop["_stop"], "left_anti")
    return kept.drop("word")


def tags_by_rule(
    events: DataFrame,
    rule: str,
    dictionary: DataFrame | None = None,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """``(sessionid, tag, weight)`` rows that one rule gives each event; no ID filter."""
    if rule not in RULES:
        raise ValueError(f"unknown tag rule {rule!r}")
    if rule == "app":
        if dictionary is None:
            raise ValueError("the app rule needs the app dictionary")
        events = with_app_name_or_id(events, dictionary)
    rows = _tag_rows(events, ["sessionid"], [rule])
    if rule == "keywords":
        if stop_words is None:
            raise ValueError("the keyword rule needs the stop words")
        return _drop_stop_words(rows, stop_words)
    return rows.drop("word")


def event_tags(
    events: DataFrame,
    dictionary: DataFrame,
    stop_words: DataFrame,
    rules: str = STANDARD,
) -> DataFrame:
    """``(user_key, tag, weight)`` for every tag of every identified event, repeats kept."""
    keyed = identified_events(events)
    named = with_app_name_or_id(keyed, dictionary)
    rows = _tag_rows(named, ["user_key"], rules_for(rules))
    return _drop_stop_words(rows, stop_words)


def tags_of_events(events: DataFrame, dictionary: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(event, tag)`` for every distinct tag of every identified event; ``event`` numbers the events, repeats apart."""
    keyed = identified_events(events).withColumn("event", F.monotonically_increasing_id())
    rows = _tag_rows(with_app_name_or_id(keyed, dictionary), ["event"], rules_for(STANDARD))
    return _drop_stop_words(rows, stop_words).select("event", "tag").distinct()


def keyword_tags(events: DataFrame, stop_words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, tag, weight)`` for every keyword tag of every event, repeats kept."""
    return _drop_stop_words(_tag_rows(events, list(keys), ["keywords"]), stop_words)


def keyword_words(events: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(sessionid, word)`` per keyword segment that is not a stop word, repeats kept.

    Segments are not length-filtered here; NULL keyword lists give no rows.
    """
    segments = F.split(F.col("keywords"), "\\" + KEYWORD_SEPARATOR, -1)
    words = events.select("sessionid", F.explode(segments).alias("word"))
    stop = stop_words.select(F.col("word").alias("_stop"))
    return words.join(stop, words["word"] == stop["_stop"], "left_anti")
