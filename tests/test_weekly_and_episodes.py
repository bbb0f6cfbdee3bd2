"""Glucose episodes, weekly languages and retention: rows worked out by hand, and the landed tables against DuckDB."""

import datetime as dt

import pytest
from lake_compare import assert_same_rows, data_dir

from lakeworks.jobs import activity, activity_duckdb, glucose, glucose_duckdb, repositories, repositories_duckdb
from lakeworks.plans import activity as a
from lakeworks.plans import glucose as g
from lakeworks.plans import repositories as r

MONDAY = dt.date(2023, 5, 1)


def day(n):
    return MONDAY + dt.timedelta(n)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_tables(spark, scale):
    base = data_dir(scale)
    assert_same_rows(glucose.glucose_excursion_episodes(spark, base), scale, glucose_duckdb.GLUCOSE_EXCURSION_EPISODES_SQL)
    assert_same_rows(repositories.language_activity_weekly(spark, base), scale, repositories_duckdb.LANGUAGE_ACTIVITY_WEEKLY_SQL)
    assert_same_rows(activity.contributor_retention_weekly(spark, base), scale, activity_duckdb.CONTRIBUTOR_RETENTION_WEEKLY_SQL)


def test_episodes_cross_midnight_and_end_at_gaps(spark):
    start = dt.datetime(2023, 5, 1, 23, 50)
    # Minutes after the start and glucose of each reading.
    readings = {
        "a": [(0, 200), (10, 250), (20, 190), (30, 100), (40, 200), (50, 60), (60, 50), (65, 69)],
        None: [(0, 60), (15, 55), (31, 54), (40, 53)],
        "short": [(0, 300), (14, 300)],
    }
    rows = [(f"{device}{m}", value, start + dt.timedelta(minutes=m), device) for device, of in readings.items() for m, value in of]
    staged = spark.createDataFrame(rows, "entry_id string, glucose_mg_dl long, reading_timestamp timestamp, device string")
    staged = staged.selectExpr("*", "reading_timestamp timestamp_iso", "'Flat' direction", "0L trend")
    found = {(e.device, e.episode_start, e.kind, e.duration_minutes, e.reading_count, e.extreme_glucose_mg_dl) for e in g.excursion_episodes(g.fct_glucose_readings(staged)).collect()}
    assert found == {
        ("a", start, "high", 20, 3, 250), ("a", start + dt.timedelta(minutes=50), "low", 15, 3, 50), (None, start, "low", 15, 2, 55)
    }


def test_events_take_the_language_of_their_day(spark):
    events = [("x/a", day(0), "ann"), ("x/a", day(2), "ann"), ("x/a", day(3), "bob"), ("x/a", day(8), "bob"), (None, day(8), None), ("x/b", day(8), "ann")]
    history = [(1, "x/a", "Go", day(2)), (2, "x/a", "Rust", day(2)), (1, "x/a", None, day(7)), (3, "x/b", "C", day(9))]
    found = r.language_activity(
        spark.createDataFrame(events, "repository_name string, event_date date, actor_username string"),
        spark.createDataFrame(history, "repository_id long, repository_full_name string, primary_language string, _partition_date date"),
    )
    assert {tuple(row) for row in found.collect()} == {
        (MONDAY, "Unknown", 1, 1, 1, 1 / 3), (MONDAY, "Rust", 2, 1, 2, 2 / 3), (day(7), "Unknown", 3, 2, 2, 1.0)
    }


def test_accounts_that_come_back(spark):
    events = [("ann", day(6)), ("ann", day(7)), ("ann", day(8)), ("Ann", day(0)), ("bob", day(7)), ("bob", day(28)), (None, day(0)), ("eve", None)]
    found = a.contributor_retention(spark.createDataFrame(events, "actor_username string, event_date date"))
    assert {tuple(row) for row in found.collect()} == {
        (MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 2, 1, 0.5), (day(7), 0, 1, 1, 1.0), (day(7), 3, 1, 1, 1.0)
    }
