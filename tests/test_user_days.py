"""The per-user day reports agree with each other: cohorts, new users and activity days."""

from __future__ import annotations

import pytest

from bidlens.plans import audience


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_day_reports_agree(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    daily = {r.day: r for r in audience.daily_new_and_returning_users(spark, tables_dir).collect()}
    retention = audience.user_retention_by_first_day(spark, tables_dir).collect()
    activity = audience.user_activity_days(spark, tables_dir).collect()

    assert all(r.active_users == r.new_users + r.returning_users for r in daily.values())
    cohorts = {r.first_day: r.users for r in retention if r.days_since_first == 0}
    assert cohorts == {day: r.new_users for day, r in daily.items() if r.new_users > 0}
    assert all(r.cohort_users == cohorts[r.first_day] and r.users <= r.cohort_users for r in retention)
    assert sum(cohorts.values()) == len(activity)
    assert sum(r.users for r in retention) == sum(r.active_days for r in activity)
    first_days = {}
    for r in activity:
        first_days[r.first_day] = first_days.get(r.first_day, 0) + 1
    assert first_days == cohorts
