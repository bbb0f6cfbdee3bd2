"""Boundary cases on small hand-built rows, run through the model functions directly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeworks.plans import activity as a
from lakeworks.plans import catalog as c
from lakeworks.plans import glucose as g
from lakeworks.plans import repositories as r

T0 = dt.datetime(2024, 1, 15, 23, 58)


def _stg(spark, rows):
    """Staged readings from (entry_id, glucose, timestamp, device)."""
    return spark.createDataFrame(rows, "entry_id string, glucose_mg_dl bigint, reading_timestamp timestamp, device string").select(
        "entry_id", "glucose_mg_dl", F.col("reading_timestamp").alias("timestamp_iso"), F.lit("Flat").alias("direction"),
        F.lit(4).cast("bigint").alias("trend"), "device", "reading_timestamp",
    )


def test_glucose_category_and_range_edges(spark):
    values = [19, 20, 69, 70, 180, 181, 250, 251, 600, 601]
    loaded = spark.createDataFrame(
        [(f"e{v}", v, 0, T0, 4, None, "d", "sgv", 0, T0, "l", T0, T0.date()) for v in values],
        "_id string, sgv bigint, date bigint, date_string timestamp, trend bigint, direction string, device string, type string, "
        "utc_offset bigint, sys_time timestamp, _load_id string, _ingested_at timestamp, _partition_date date",
    )
    fct = g.fct_glucose_readings(g.stg_glucose_entries(loaded))
    got = {row.glucose_mg_dl: (row.glucose_category, row.is_in_range) for row in fct.collect()}
    assert got == {
        20: ("hypoglycemia", 0), 69: ("hypoglycemia", 0), 70: ("in_range", 1), 180: ("in_range", 1),
        181: ("hyperglycemia_mild", 0), 250: ("hyperglycemia_mild", 0), 251: ("hyperglycemia_severe", 0),
        600: ("hyperglycemia_severe", 0),
    }


def test_gaps_cross_midnight_ties_and_null_devices(spark):
    rows = [
        ("a1", 100, T0, "d"),
        ("a2", 110, T0 + dt.timedelta(minutes=4, seconds=20), "d"),  # crosses midnight, 4 min 20 s
        ("a3", 120, T0 + dt.timedelta(minutes=4, seconds=20), "d"),  # equal time: ordered by id
        ("n1", 90, T0, None),
        ("n2", 95, T0 + dt.timedelta(hours=3), None),  # NULL devices form one series
        ("x1", 80, T0 + dt.timedelta(minutes=1), "other"),
    ]
    fct = g.fct_glucose_readings(_stg(spark, rows), bucket_minutes=1)
    got = {row.entry_id: (row.glucose_change_mg_dl, row.minutes_since_last_reading, row.reading_date) for row in fct.collect()}
    assert got["a1"] == (None, None, dt.date(2024, 1, 15))
    assert got["a2"] == (10, 4, dt.date(2024, 1, 16))
    assert got["a3"] == (10, 0, dt.date(2024, 1, 16))
    assert got["n2"] == (5, 180, dt.date(2024, 1, 16))
    assert got["x1"] == (None, None, dt.date(2024, 1, 15))


def test_bucket_width_does_not_change_the_previous_reading(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(f"r{i:03d}", 100 + i, base + dt.timedelta(minutes=7 * i), "d" if i % 3 else None) for i in range(120)]
    stg = _stg(spark, rows)
    cols = ["entry_id", "glucose_change_mg_dl", "minutes_since_last_reading"]
    fixed_fine = sorted(tuple(x) for x in g.fct_glucose_readings(stg, bucket_minutes=5).select(*cols).collect())
    fixed_coarse = sorted(tuple(x) for x in g.fct_glucose_readings(stg, bucket_minutes=10**6).select(*cols).collect())
    assert fixed_fine == fixed_coarse


def test_calendar_parts(spark):
    rows = [("2024-01-14T12:00:00Z",), ("2024-12-30T00:00:00Z",), ("2024-01-15T23:59:59.999Z",),
            ("2024-01-15 10:00:00",), ("2024-01-15T23:30:00-05:00",), ("2024-13-01T00:00:00Z",)]
    df = spark.createDataFrame(rows, "t string").select(
        "t", g.parse_iso8601("t").alias("ts")
    ).select("t", "ts", g.iso_weekday("ts").alias("dow"), g.iso_week("ts").alias("wk"), F.year("ts").alias("y"),
             g.day_name("ts").alias("dn"))
    got = {row.t: (row.ts, row.dow, row.wk, row.y, row.dn) for row in df.collect()}
    assert got["2024-01-14T12:00:00Z"][1:] == (7, 2, 2024, "Sunday")
    assert got["2024-12-30T00:00:00Z"][1:] == (1, 1, 2024, "Monday")
    assert got["2024-01-15T23:59:59.999Z"][0] == dt.datetime(2024, 1, 15, 23, 59, 59, 999000)
    assert got["2024-01-15 10:00:00"][0] == dt.datetime(2024, 1, 15, 10)
    assert got["2024-01-15T23:30:00-05:00"][0] == dt.datetime(2024, 1, 16, 4, 30)
    assert got["2024-13-01T00:00:00Z"][0] is None


def test_overview_lookback_edges_and_one_reading_day(spark):
    anchor = dt.date(2025, 3, 31)
    days = [anchor - dt.timedelta(days=91), anchor - dt.timedelta(days=90), anchor]
    readings = spark.createDataFrame([(d, 150) for d in days], "reading_date date, glucose_mg_dl bigint")
    daily = g.fct_daily_glucose_metrics(readings)
    over = g.mrt_glucose_overview(daily, anchor).orderBy("reading_date").collect()
    assert [row.reading_date for row in over] == days[1:]
    assert over[0].stddev_glucose_mg_dl is None and over[0].coefficient_of_variation is None
    assert over[0].glucose_change_from_prev_day is None and over[1].glucose_change_from_prev_day == 0.0


def test_half_up_rounding_of_exact_ties(spark):
    # 1 reading of 70 and 7 of 200: in range 1/8 = 12.5 % exactly -> 12.5; mean 183.75 -> 183.8.
    readings = spark.createDataFrame([(dt.date(2025, 1, 1), 70)] + [(dt.date(2025, 1, 1), 200)] * 7,
                                     "reading_date date, glucose_mg_dl bigint")
    row = g.fct_daily_glucose_metrics(readings).collect()[0]
    assert (row.time_in_range_pct, row.avg_glucose_mg_dl, row.time_above_range_pct) == (12.5, 183.8, 87.5)
    # 3.31 + 0.02392 * 183.75 = 7.70530 -> 7.71
    assert row.estimated_a1c_pct == 7.71


def test_activity_levels_and_streaks(spark):
    totals = {0: 0, 1: 4, 2: 5, 3: 9, 4: 10, 5: 19, 6: 20}
    start = dt.date(2025, 3, 1)
    daily = spark.createDataFrame(
        [(start + dt.timedelta(days=k), v) for k, v in totals.items()], "activity_date date, total_events bigint"
    )
    for col in ["day_name", "week_of_year", "month", "year"]:
        daily = daily.withColumn(col, F.lit(None).cast("string" if col == "day_name" else "int"))
    for col in ["unique_repos_count", "push_events", "pr_events", "issue_events", "watch_events", "fork_events",
                "code_contribution_events", "collaboration_events", "social_events"]:
        daily = daily.withColumn(col, F.lit(1).cast("bigint"))
    daily = daily.withColumn("events_per_repo", F.lit(1.0))
    out = {row.total_events: (row.activity_level, row.streak_length) for row in a.mrt_activity_overview(daily, dt.date(2025, 3, 31)).collect()}
    assert out == {0: ("inactive", 0), 4: ("light", 2), 5: ("moderate", 3), 9: ("moderate", 4), 10: ("active", 5),
                   19: ("active", 6), 20: ("very_active", 7)}
    gap = daily.where(F.col("activity_date") != start + dt.timedelta(days=3))
    streaks = {row.activity_date.day: row.streak_length for row in a.activity_streaks_calendar(gap).collect()}
    assert streaks == {2: 1, 3: 2, 5: 1, 6: 2, 7: 3}


def test_repository_recency_and_age_edges(spark):
    as_of = dt.datetime(2025, 4, 1)
    rows = []
    for i, days_ago in enumerate([30, 31, 90, 91, 0]):
        ts = (as_of - dt.timedelta(days=days_ago)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((i, f"r{i}", f"o/r{i}", 10, 0, None, ts, ts.replace("T", " ").rstrip("Z"), "l", dt.date(2025, 3, 31)))
    hist = spark.createDataFrame(
        rows, "repository_id bigint, repository_name string, repository_full_name string, stars_count bigint, "
        "forks_count bigint, primary_language string, repository_created_at string, repository_updated_at string, "
        "_load_id string, _partition_date date",
    )
    stats = {row.repository_id: row for row in r.fct_repository_stats(hist, as_of).collect()}
    assert [(stats[i].is_active_last_30d, stats[i].is_active_last_90d) for i in range(4)] == [(1, 1), (0, 1), (0, 1), (0, 0)]
    assert stats[4].repository_age_days == 0 and stats[4].stars_per_day == 0.0
    assert stats[0].language_category == "Unknown"
    langs = r.fct_repository_languages(r.fct_repository_stats(hist, as_of)).collect()[0]
    assert langs.stars_per_fork_ratio is None and langs.fork_pct is None and langs.repo_count_pct == 100.0
    # Tied stars: the greatest name wins.
    assert langs.most_starred_repo == "r4"


def test_generation_bounds_and_url_ids(spark):
    ids = [151, 152, 251, 252, 386, 387, 493, 494, 649, 650, 721, 722, 809, 810, 905, 906]
    rows = [("creature", f"n{i}", f"https://example.org/api/creature/{i}/", dt.datetime(2025, 1, 1), dt.date(2025, 1, 1)) for i in ids]
    rows += [("creature", "no-id", "https://example.org/api/creature/", dt.datetime(2025, 1, 1), dt.date(2025, 1, 1)),
             ("creature", "  MIXED-Case ", None, dt.datetime(2025, 1, 1), dt.date(2025, 1, 1))]
    lists = spark.createDataFrame(rows, "resource string, name string, url string, _ingested_at timestamp, _partition_date date")
    dims = {row.creature_name: (row.creature_id, row.generation, row.region) for row in c.dim_creatures(c.stg_creatures(lists)).collect()}
    gens = [dims[f"n{i}"][1] for i in ids]
    assert gens == [1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7, 8, 8, 9]
    assert dims["no-id"] == (None, 9, "Paldea") and dims["mixed-case"][0] is None
