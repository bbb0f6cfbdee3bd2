"""Checks on one reading day of stored tables. The readings are made up, some of them faulty."""

import datetime as dt

from lakeworks.jobs.quality import DAY_SUITES, check_reading_day
from lakeworks.session import work_dir
from lakeworks.sources.tables import read_table, write_table

GOOD, BAD, EMPTY = (dt.date(2025, 1, day) for day in (14, 15, 16))


def test_other_days_never_alter_the_result(spark):
    root = work_dir(spark, "day-gate")
    noon = {day: dt.datetime.combine(day, dt.time(12)) for day in (GOOD, BAD)}
    readings = [("a", 100, noon[GOOD], 12, GOOD), ("b", 90, noon[BAD], 12, BAD), ("b", 700, noon[BAD], 12, BAD), ("a", None, noon[BAD], 12, BAD)]
    schema = "entry_id string, glucose_mg_dl long, reading_timestamp timestamp, hour_of_day int, reading_date date"
    write_table(spark.createDataFrame(readings, schema), f"{root}/readings", ["reading_date"])
    days = [(GOOD, 1, 100.0, 100.0, dt.date(2025, 1, 1)), (BAD, 3, 395.0, 101.0, dt.date(2025, 1, 1))]
    schema = "reading_date date, reading_count long, avg_glucose_mg_dl double, time_in_range_pct double, _month date"
    write_table(spark.createDataFrame(days, schema), f"{root}/days", ["_month"])
    tables = {name: f"{root}/{'readings' if 'readings' in name else 'days'}" for name in DAY_SUITES}

    good = check_reading_day(spark, tables, GOOD, f"{root}/good").collect()
    assert len(good) == sum(map(len, DAY_SUITES.values()))
    assert all(row.passed and row.partition_key == GOOD and row.total_count == 1 for row in good)

    bad = check_reading_day(spark, tables, BAD, f"{root}/bad").collect()
    failed = {(row.table_name, row.check_name): row.failed_count for row in bad if not row.passed}
    expected = {"not_null_glucose_mg_dl": 1, "unique_entry_id": 2, "range_glucose_mg_dl": 1}
    wanted = {("fct_glucose_readings", name): n for name, n in expected.items()}
    wanted |= {("mrt_glucose_readings", f"mr_{name}"): n for name, n in expected.items()}
    wanted |= {("fct_daily_glucose_metrics", "range_time_in_range_pct"): 1, ("mrt_glucose_overview", "mo_range_time_in_range_pct"): 1}
    assert failed == wanted
    stored = {row.check_name: row.samples for row in read_table(spark, f"{root}/bad/fct_glucose_readings").collect()}
    assert stored["unique_entry_id"] == ["b"] and stored["range_glucose_mg_dl"] == ["700"]

    empty = check_reading_day(spark, tables, EMPTY, f"{root}/empty").collect()
    assert {row.check_name for row in empty if not row.passed} == {"freshness", "min_rows", "mr_min_rows", "mo_min_rows"}
