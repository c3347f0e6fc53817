"""Tags, user profiles and person linking, each a job of ``(spark, tables_dir)``.

The profile jobs read the ad events with two side inputs, the app dictionary export and
the stop-word file. Tagging is one pass over the events; profiles are one aggregation on
``(user_key, tag)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.dates import request_day
from bidlens.operators import linking, profiles, tag_sets, tags
from bidlens.operators.identity import identified_events
from bidlens.plans.sql_fragments import (
    APP_DICTIONARY,
    ID_PREFIXES,
    USER_KEY,
    VALID_REQUEST_TIME,
    not_blank,
)
from bidlens.session import new_output_path
from bidlens.sinks.files import write_text_and_return
from bidlens.sources import side_inputs, tables


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    events = tables.bid_log(spark, tables_dir)
    dictionary = side_inputs.app_dictionary(tables.app_dict_lines(spark, tables_dir))
    stop = tables.stop_words(spark, tables_dir)
    return events, dictionary, stop


def _rule_job(rule: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        events, dictionary, stop = _inputs(spark, tables_dir)
        return tags.tags_by_rule(events, rule, dictionary, stop)

    job.__name__ = job.__qualname__ = f"tag_{rule}"
    job.__doc__ = f"``(sessionid, tag, weight)`` of the {rule.replace('_', ' ')} rule for every event."
    return job


tag_slot_type = _rule_job("slot_type")
tag_slot_name = _rule_job("slot_name")
tag_channel = _rule_job("channel")
tag_app = _rule_job("app")
tag_os = _rule_job("os")
tag_network = _rule_job("network")
tag_carrier = _rule_job("carrier")
tag_keywords = _rule_job("keywords")
tag_province = _rule_job("province")
tag_city = _rule_job("city")


def keyword_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(sessionid, word)``: keyword segments that are not stop words, repeats kept."""
    events, _, stop = _inputs(spark, tables_dir)
    return tags.keyword_words(events, stop)


KEYWORD_WORDS_SQL = """
SELECT sessionid, word FROM (SELECT sessionid, unnest(string_split(keywords, '|')) AS word FROM bid_log)
WHERE word NOT IN (SELECT word FROM stop_words)
"""


def top_keywords_by_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keyword tags per request day: ``(day, rank, keyword, events)``.

    Keywords are those the keyword tag keeps (3 to 7 UTF-16 units, not a stop word),
    counted once per occurrence on every event with a valid request time; ties go to the
    keyword in code-point order. Counts are partial per ``(day, keyword)``, and the
    ``row_number() <= k`` filter trims each day to ``k`` rows inside every task before
    the shuffle on the day.
    """
    events, _, stop = _inputs(spark, tables_dir)
    dated = events.select(request_day("requestdate").alias("day"), "keywords").where(
        F.col("day").isNotNull()
    )
    tagged = tags.keyword_tags(dated, stop, ["day"])
    keyword = F.expr("substring(tag, 2)").alias("keyword")
    counts = tagged.groupBy("day", keyword).agg(F.count("*").alias("events"))
    w = Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("keyword"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "keyword", "events")
    )


def event_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_key, tag, weight)`` for every tag of every identified event."""
    events, dictionary, stop = _inputs(spark, tables_dir)
    return tags.event_tags(events, dictionary, stop)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_key, tag, weight)``: tag weights summed per user."""
    return profiles.user_profiles(event_tags(spark, tables_dir))


def user_profiles_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User profiles without slot-type tags, as the original profile job emits them."""
    events, dictionary, stop = _inputs(spark, tables_dir)
    return profiles.user_profiles(tags.event_tags(events, dictionary, stop, tags.AS_WRITTEN))


def user_profile_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user: ``tags`` maps each tag to its summed weight."""
    return profiles.nested_profiles(user_profiles(spark, tables_dir))


def user_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's five heaviest tags, ranked."""
    return profiles.top_tags(user_profiles(spark, tables_dir))


def tag_audience_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: users carrying it and their total weight."""
    return profiles.tag_audience_sizes(user_profiles(spark, tables_dir))


def approx_tag_audience_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: an estimate of the users carrying it, straight from the tag rows."""
    return profiles.approx_tag_audience_sizes(event_tags(spark, tables_dir))


def user_profile_text(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write ``user,tag,weight,...`` lines, one per user, and return them as ``line``."""
    lines = profiles.profile_lines(user_profiles(spark, tables_dir))
    return write_text_and_return(lines, target or new_output_path(spark, "user_profile_text"))


def linked_user_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_key, person_key)`` for every device ID, linked through shared events."""
    return linking.linked_user_keys(tables.bid_log(spark, tables_dir))


def linked_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles merged over linked device IDs: ``(person_key, tag, weight)``."""
    links = linked_user_keys(spark, tables_dir)
    return linking.linked_profiles(user_profiles(spark, tables_dir), links)


# --- expected-result SQL for the tag and profile jobs ---------------------------------------

_UTF16_LEN = "(length({0}) + length(regexp_replace({0}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"

_NAMED_EVENTS = f"""
  SELECT b.*,
    CASE WHEN {not_blank("b.appname")} THEN b.appname
         WHEN {not_blank("b.appid")} THEN (CASE WHEN d.appid IS NOT NULL THEN d.dict_name ELSE b.appid END)
    END AS tag_app_name
  FROM bid_log b LEFT JOIN ({APP_DICTIONARY}) d ON b.appid = d.appid
"""

_SINGLE_TAGS = f"""
  SELECT k, CASE WHEN adspacetype > 0 THEN printf('LC%02d', adspacetype) END AS tag, 1 AS weight FROM ev
  UNION ALL SELECT k, CASE WHEN {not_blank("adspacetypename")} THEN 'LN' || adspacetypename END, 1 FROM ev
  UNION ALL SELECT k, 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR), 1 FROM ev
  UNION ALL SELECT k, 'APP' || tag_app_name, 1 FROM ev
  UNION ALL SELECT k, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
                      ELSE 'D00010004' END, 1 FROM ev
  UNION ALL SELECT k, CASE networkmannername WHEN 'wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
                      WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END,
                   CASE WHEN networkmannername = '4G' THEN 2 ELSE 1 END FROM ev
  UNION ALL SELECT k, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
                      WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END, 1 FROM ev
  UNION ALL SELECT k, CASE WHEN {not_blank("provincename")} THEN 'ZP' || provincename END, 1 FROM ev
  UNION ALL SELECT k, CASE WHEN {not_blank("cityname")} THEN 'ZC' || cityname END, 1 FROM ev
  UNION ALL SELECT k, 'K' || w, 1 FROM (SELECT k, unnest(string_split(keywords, '|')) AS w FROM ev)
    WHERE {_UTF16_LEN.format("w")} BETWEEN 3 AND 7 AND w NOT IN (SELECT word FROM stop_words)
"""

_IDENTIFIED = " OR ".join(f"coalesce({c} <> '', false)" for c, _ in ID_PREFIXES)

EVENT_TAGS_SQL = f"""
WITH ev AS (
  SELECT * FROM (SELECT *, {USER_KEY} AS k FROM ({_NAMED_EVENTS}) WHERE {_IDENTIFIED})
  WHERE k IS NOT NULL
)
SELECT k AS user_key, tag, CAST(weight AS INTEGER) AS weight FROM ({_SINGLE_TAGS}) WHERE tag IS NOT NULL
"""

USER_PROFILES_SQL = f"""
SELECT user_key, tag, CAST(sum(weight) AS BIGINT) AS weight FROM ({EVENT_TAGS_SQL}) GROUP BY user_key, tag
"""

USER_PROFILES_AS_WRITTEN_SQL = f"""
SELECT * FROM ({USER_PROFILES_SQL}) WHERE NOT regexp_full_match(tag, 'LC[0-9]+')
"""

TAG_AUDIENCE_SIZES_SQL = f"""
SELECT tag, CAST(count(*) AS BIGINT) AS users, CAST(sum(weight) AS BIGINT) AS total_weight
FROM ({USER_PROFILES_SQL}) GROUP BY tag
"""

USER_TOP_TAGS_SQL = f"""
SELECT user_key, CAST(rank AS INTEGER) AS rank, tag, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY weight DESC, tag ASC) AS rank
  FROM ({USER_PROFILES_SQL})
) WHERE rank <= 5
"""


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of tags that share a user: both audiences and the users in both, so that campaigns don't pay twice for the same people."""
    return tag_sets.audience_overlap(user_profiles(spark, tables_dir))


AUDIENCE_OVERLAP_SQL = f"""
WITH p AS MATERIALIZED (SELECT user_key, tag, count(*) OVER (PARTITION BY tag) AS users FROM ({USER_PROFILES_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b, a.users AS users_a, b.users AS users_b, count(*) AS shared_users
FROM p a JOIN p b ON a.user_key = b.user_key AND a.tag < b.tag GROUP BY ALL
"""


def frequent_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set of tags on at least one in a hundred events: how many events have them all, to define target groups."""
    events, dictionary, stop = _inputs(spark, tables_dir)
    return tag_sets.frequent_tag_sets(tags.tags_of_events(events, dictionary, stop), identified_events(events).count())


def _rule_sql(select_tag: str, weight: str = "1", where: str = "true") -> str:
    return (
        f"SELECT sessionid, tag, CAST({weight} AS INTEGER) AS weight FROM "
        f"(SELECT sessionid, {select_tag} AS tag, networkmannername FROM ({_NAMED_EVENTS}) WHERE {where}) "
        "WHERE tag IS NOT NULL"
    )


TAG_SLOT_TYPE_SQL = _rule_sql("CASE WHEN adspacetype > 0 THEN printf('LC%02d', adspacetype) END")
TAG_SLOT_NAME_SQL = _rule_sql(f"CASE WHEN {not_blank('adspacetypename')} THEN 'LN' || adspacetypename END")
TAG_CHANNEL_SQL = _rule_sql("'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR)")
TAG_APP_SQL = _rule_sql("'APP' || tag_app_name")
TAG_OS_SQL = _rule_sql(
    "CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END"
)
TAG_NETWORK_SQL = _rule_sql(
    "CASE networkmannername WHEN 'wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002' "
    "WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END",
    weight="CASE WHEN networkmannername = '4G' THEN 2 ELSE 1 END",
)
TAG_CARRIER_SQL = _rule_sql(
    "CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' "
    "WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END"
)
TAG_PROVINCE_SQL = _rule_sql(f"CASE WHEN {not_blank('provincename')} THEN 'ZP' || provincename END")
TAG_CITY_SQL = _rule_sql(f"CASE WHEN {not_blank('cityname')} THEN 'ZC' || cityname END")
TOP_KEYWORDS_BY_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, keyword, events FROM (
  SELECT day, keyword, events,
    row_number() OVER (PARTITION BY day ORDER BY events DESC, keyword) AS rank
  FROM (
    SELECT day, w AS keyword, CAST(count(*) AS BIGINT) AS events
    FROM (
      SELECT substr(requestdate, 1, 10) AS day, unnest(string_split(keywords, '|')) AS w
      FROM bid_log WHERE {VALID_REQUEST_TIME}
    )
    WHERE {_UTF16_LEN.format("w")} BETWEEN 3 AND 7 AND w NOT IN (SELECT word FROM stop_words)
    GROUP BY day, w
  )
) WHERE rank <= 10
"""

TAG_KEYWORDS_SQL = f"""
SELECT sessionid, 'K' || w AS tag, CAST(1 AS INTEGER) AS weight
FROM (SELECT sessionid, unnest(string_split(keywords, '|')) AS w FROM bid_log)
WHERE {_UTF16_LEN.format("w")} BETWEEN 3 AND 7 AND w NOT IN (SELECT word FROM stop_words)
"""
