"""Jobs of ``(spark, tables_dir)`` over a folder of stored tables.

* ``reports`` - funnel reports by dimension, rollups, totals, rates, top apps, per-event
  flags, win-price quantiles and caller SQL over the event table.
* ``report_jobs`` - the reports that deliver themselves: JSON Lines, JDBC and text lines.
* ``dictionaries`` - the app dictionary, stop words, app-name lookups, store publishing
  and dictionary coverage.
* ``audience`` - user keys, distinct users, key-type mix and row repeats.
* ``behaviour`` - click bursts, home cells, devices behind hashed IDs and look-alike users.
* ``predictions`` - click probability and winning price, each with a saved model.
* ``profiles`` - tags, user profiles and their views, and person linking.
* ``ingest`` - raw log lines to the typed event table, with a quarantine of rejects.
* ``quality`` - collector lateness, app-name conflicts and store publish previews.

Where a job's result can be stated in SQL, the module also holds that statement as a
``<JOB>_SQL`` constant, run by the tests on DuckDB over the same tables.
"""
