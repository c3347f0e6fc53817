"""Physical plans: pruned scans, broadcast lookups, one scan per pass and no Python."""

from __future__ import annotations

import re

import pytest

from bidlens.plans import audience, dictionaries, profiles, reports

from .conftest import as_bag


def physical(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def scan_blocks(plan: str) -> list[str]:
    """Detail blocks of the Parquet scans in a formatted plan."""
    return [b for b in plan.split("\n\n") if re.match(r"\(\d+\) Scan parquet", b.strip())]


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.mark.parametrize(
    "job",
    [
        reports.funnel_by_region,
        reports.funnel_all_dimensions,
        reports.funnel_by_app,
        reports.top_apps_by_win_spend,
        dictionaries.dictionary_coverage,
        audience.distinct_users_by_region,
        profiles.event_tags,
        profiles.user_profiles,
        profiles.user_top_tags,
        profiles.top_keywords_by_day,
        audience.impression_frequency,
        reports.session_conversion_by_channel,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_in_plans(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_reads_only_its_columns(spark, sf001):
    plan = physical(reports.funnel_by_region(spark, sf001))
    (schema,) = read_schemas(plan)
    names = {field.split(":")[0] for field in schema.split(",")}
    assert names == {
        "provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling",
        "isbid", "iswin", "adorderid", "winprice", "adpayment",
    }
    assert plan.count("HashAggregate (") == 2 and plan.count("Exchange (") == 1


def test_all_dimensions_is_one_scan(spark, sf001):
    plan = physical(reports.funnel_all_dimensions(spark, sf001))
    assert len(scan_blocks(plan)) == 1 and "Expand" in plan


def test_lookups_are_broadcast(spark, sf001):
    for job in (reports.funnel_by_app, dictionaries.join_app_name, profiles.event_tags):
        plan = physical(job(spark, sf001))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, job.__name__


def test_tagging_scans_events_once(spark, sf001):
    plan = physical(profiles.event_tags(spark, sf001))
    scans = [block for block in scan_blocks(plan) if "bid_log" in block]
    assert len(scans) == 1
    pushed = [line for line in scans[0].splitlines() if line.startswith("PushedFilters")]
    assert pushed and "Or(" in pushed[0]


@pytest.mark.parametrize("job", [profiles.user_top_tags, profiles.top_keywords_by_day], ids=lambda j: j.__name__)
def test_top_k_limits_before_shuffle(spark, sf001, job):
    tree = physical(job(spark, sf001)).split("\n\n")[0]
    limit_below_exchange = re.search(r"Exchange[^\n]*\n(?:[^\n]*\n)*?[^\n]*WindowGroupLimit", tree)
    assert tree.count("WindowGroupLimit") == 2 and limit_below_exchange


def test_hot_keys_of_large_side_inputs_are_split(spark, sf01):
    """With no room to broadcast, the joins with the dictionary and the stop words split their hot key."""
    from bidlens.operators import app_names, tags
    from bidlens.session import stored
    from bidlens.sources import side_inputs, tables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    events = tables.bid_log(spark, sf01).repartition(8)
    dictionary = stored(side_inputs.app_dictionary(tables.app_dict_lines(spark, sf01)), "dictionary")
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        named = app_names.with_app_name(events.select("appid", "appname"), dictionary)
        words = tags.event_tags(events, dictionary, tables.stop_words(spark, sf01))
        for df in (named, words):
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
