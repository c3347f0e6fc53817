"""Output and checkpoint locations come from the session's shared folder."""

from __future__ import annotations

import pytest

from bidlens import session


def test_output_paths_are_fresh_and_under_the_output_root(spark):
    root = spark.conf.get(session.OUTPUT_DIR_CONF)
    a = session.new_output_path(spark, "report")
    b = session.new_output_path(spark, "report")
    assert a != b and a.startswith(root.rstrip("/") + "/report/")


def test_configured_checkpoint_folder_is_used(spark):
    expected = spark.conf.get(session.CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    assert session.shared_dir(spark) == expected.rstrip("/")


def test_folder_given_to_the_context_is_used(spark, monkeypatch):
    monkeypatch.setattr(session, "_configured_dir", lambda _: None)
    monkeypatch.setattr(session, "_context_dir", lambda _: "/shared/checkpoints/abc/")
    assert session.shared_dir(spark) == "/shared/checkpoints/abc"


def test_cluster_session_without_shared_folder_is_refused(spark, monkeypatch):
    monkeypatch.setattr(session, "_configured_dir", lambda _: None)
    monkeypatch.setattr(session, "_context_dir", lambda _: None)
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    with pytest.raises(ValueError):
        session.shared_dir(spark)


def test_stored_table_is_a_copy(spark):
    df = session.stored(spark.range(5), "numbers")
    assert sorted(r.id for r in df.collect()) == list(range(5)) and df.inputFiles()


def test_local_session_without_any_checkpoint_setting(sf001, tmp_path):
    """A fresh local session with no shared folder configured still checkpoints and writes."""
    import os
    import subprocess
    import sys

    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    (conf_dir / "spark-defaults.conf").write_text("spark.ui.enabled false\n")
    script = (
        "import sys\n"
        "from pyspark.sql import SparkSession\n"
        "from bidlens import session\n"
        "from bidlens.plans import profiles, report_jobs\n"
        "spark = SparkSession.builder.master('local[2]').getOrCreate()\n"
        "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
        "print(session.shared_dir(spark))\n"
        "print(profiles.linked_user_keys(spark, sys.argv[1]).count())\n"
        "print(report_jobs.region_count_json(spark, sys.argv[1]).count())\n"
    )
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir), PYTHONPATH=repo)
    done = subprocess.run(
        [sys.executable, "-c", script, sf001], env=env, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-2000:]
    folder, links, regions = done.stdout.split()
    assert "bidlens-" in folder and int(links) > 0 and int(regions) > 0
