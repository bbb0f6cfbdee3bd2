"""Glucose jobs against DuckDB statements of the same results, at two scales and on odd rows."""

from __future__ import annotations

import math

import pytest

from lake_compare import assert_same_rows, data_dir, duck
from lakeworks.jobs import glucose as J
from lakeworks.jobs import glucose_duckdb as S

SCALES = ["sf0.001", "odd"]

CASES = [
    ("stg_glucose_entries", S.STG_GLUCOSE_ENTRIES_SQL),
    ("fct_glucose_readings", S.FCT_GLUCOSE_READINGS_SQL),
    ("fct_daily_glucose_metrics", S.FCT_DAILY_GLUCOSE_METRICS_SQL),
    ("mrt_glucose_readings", S.MRT_GLUCOSE_READINGS_SQL),
    ("mrt_glucose_overview", S.MRT_GLUCOSE_OVERVIEW_SQL),
    ("glucose_hourly_percentiles_exact", S.GLUCOSE_HOURLY_PERCENTILES_EXACT_SQL),
    ("analyst_row_count", S.ANALYST_ROW_COUNT_SQL),
    ("analyst_date_range", S.ANALYST_DATE_RANGE_SQL),
    ("analyst_latest_readings", S.ANALYST_LATEST_READINGS_SQL),
    ("analyst_last_week", S.ANALYST_LAST_WEEK_SQL),
    ("analyst_last_day", S.ANALYST_LAST_DAY_SQL),
    ("dashboard_recent_overview", S.DASHBOARD_RECENT_OVERVIEW_SQL),
    ("dashboard_in_range_days", S.DASHBOARD_IN_RANGE_DAYS_SQL),
    ("device_daily_glucose_metrics", S.DEVICE_DAILY_GLUCOSE_METRICS_SQL),
    ("device_reading_gaps", S.DEVICE_READING_GAPS_SQL),
    ("check_reading_rule_violations", S.CHECK_READING_RULE_VIOLATIONS_SQL),
    ("alert_sustained_variability", S.ALERT_SUSTAINED_VARIABILITY_SQL),
    ("dedup_first_readings", S.DEDUP_FIRST_READINGS_SQL),
    ("extract_reading_day", S.EXTRACT_READING_DAY_SQL),
    ("load_glucose_entries", S.LOADED_READINGS_SQL),
    ("reading_quarantine_summary", S.READING_QUARANTINE_SUMMARY_SQL),
    ("ambulatory_glucose_profile", S.AMBULATORY_GLUCOSE_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb(spark, scale, name, sql):
    df = getattr(J, name)(spark, data_dir(scale))
    assert_same_rows(df, scale, sql)


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_patterns_exact_columns_and_quartile_ranks(spark, scale):
    df = J.mrt_glucose_hourly_patterns(spark, data_dir(scale))
    cols = ["hour_of_day", "day_of_week", "day_name", "reading_count", "avg_glucose_mg_dl",
            "time_in_range_pct", "stddev_glucose_mg_dl"]
    assert_same_rows(df, scale, S.MRT_GLUCOSE_HOURLY_PATTERNS_SQL, cols)
    # Each approximate quartile must be a value of its group whose rank lies within 1 % of n
    # (at least one rank) of the exact rank ceil(p * n).
    con = duck(scale)
    ranks = con.sql(f"""
        WITH mr AS ({S.MRT_GLUCOSE_READINGS_SQL})
        SELECT hour_of_day, day_of_week, glucose_mg_dl,
               min(rk) AS lo, max(rk) AS hi, max(n) AS n FROM (
            SELECT *, row_number() OVER (PARTITION BY hour_of_day, day_of_week ORDER BY glucose_mg_dl) AS rk,
                   count(*) OVER (PARTITION BY hour_of_day, day_of_week) AS n
            FROM mr WHERE reading_timestamp >= TIMESTAMP '2025-03-01' AND reading_timestamp < TIMESTAMP '2025-04-01')
        GROUP BY ALL""").fetchall()
    span = {(h, d, g): (lo, hi, n) for h, d, g, lo, hi, n in ranks}
    for r in df.collect():
        for p, c in [(0.25, "p25_glucose_mg_dl"), (0.5, "median_glucose_mg_dl"), (0.75, "p75_glucose_mg_dl")]:
            lo, hi, n = span[(r.hour_of_day, r.day_of_week, int(r[c]))]
            exact = math.ceil(p * n)
            tol = max(1, 0.01 * n)
            assert lo - tol <= exact <= hi + tol, (r, c)
