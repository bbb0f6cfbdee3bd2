"""Daily outage and contributor summaries on small tables made up for the tests."""

import datetime as dt

from lakeworks.plans import activity, glucose

MONDAY, TUESDAY = dt.date(2023, 5, 1), dt.date(2023, 5, 2)


def test_outages_by_day(spark):
    rows = [("a", MONDAY, None), ("a", MONDAY, 16), ("a", MONDAY, 15), ("a", TUESDAY, 2000), ("a", TUESDAY, 30), (None, MONDAY, 5)]
    fct = spark.createDataFrame(rows, "device string, reading_date date, minutes_since_last_reading long")
    found = {tuple(r) for r in glucose.device_outages_by_day(fct).collect()}
    assert found == {("a", MONDAY, 1, 16), ("a", TUESDAY, 2, 2030), (None, MONDAY, 0, 0)}


def test_contributors_and_share_of_bots(spark):
    rows = [("ann", MONDAY, "social"), ("ann", MONDAY, "other"), ("ci[bot]", MONDAY, "code_contribution"), ("ci[BOT]", MONDAY, "other")]
    rows += [(None, MONDAY, "documentation"), (None, TUESDAY, "collaboration")]
    fct = spark.createDataFrame(rows, "actor_username string, _partition_date date, event_category string")
    found = {tuple(r) for r in activity.contributor_activity(fct).collect()}
    assert found == {
        ("ann", MONDAY, False, 2, 0, 0, 1, 0, 1, 1 / 3),
        ("ci[bot]", MONDAY, True, 1, 1, 0, 0, 0, 0, 1 / 3),
        ("ci[BOT]", MONDAY, False, 1, 0, 0, 0, 0, 1, 1 / 3),
        (None, MONDAY, None, 1, 0, 0, 0, 1, 0, 1 / 3),
        (None, TUESDAY, None, 1, 0, 1, 0, 0, 0, None),
    }
