"""Quality checks: seeded faults are counted exactly; suites on landed data match DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lake_compare import data_dir, duck
from lakeworks.jobs import quality as Q
from lakeworks.jobs import repositories_duckdb as RS
from lakeworks.operators import quality as q
from lakeworks.plans import repositories as r

NOW = dt.datetime(2025, 4, 1)


def _results(df):
    return {row.check_name: (row.failed_count, row.total_count, row.passed) for row in df.collect()}


def test_each_rule_counts_seeded_faults(spark):
    rows = [
        (1, 25, "Flat", dt.datetime(2025, 3, 31, 12)),
        (2, 700, "flat ", dt.datetime(2025, 3, 30)),  # out of range, unknown direction
        (2, None, None, None),  # duplicate id, NULL glucose
        (None, 10, "NONE", dt.datetime(2025, 3, 1)),  # NULL id, out of range
    ]
    df = spark.createDataFrame(rows, "id int, g int, direction string, ts timestamp")
    checks = [
        q.not_null("id"), q.not_null("g"), q.unique("id"), q.in_range("g", 20, 600),
        q.accepted("direction", ["Flat", "NONE"]), q.min_rows(5), q.freshness("ts", 24),
    ]
    got = _results(q.run_suite(df, "t", checks, now=F.lit(NOW)))
    assert got == {
        "not_null_id": (1, 4, False),
        "not_null_g": (1, 4, False),
        "unique_id": (2, 4, False),
        "range_g": (2, 4, False),
        "accepted_direction": (1, 4, False),
        "min_rows": (1, 1, False),
        "freshness": (0, 1, True),
    }


def test_login_pattern_boundaries(spark):
    logins = ["a-b", "a--b", "-a", "a-", "x" * 39, "x" * 40, "relay-ci[bot]", "Ab9"]
    df = spark.createDataFrame([(s,) for s in logins], "login string")
    ok = {row.login: row.ok for row in df.select("login", F.col("login").rlike(r.LOGIN_PATTERN).alias("ok")).collect()}
    assert ok == {"a-b": True, "a--b": False, "-a": False, "a-": False, "x" * 39: True, "x" * 40: False,
                  "relay-ci[bot]": False, "Ab9": True}


def test_empty_input_fails_min_rows_but_passes_strict_schema(spark):
    empty = spark.createDataFrame([], Q.DAILY_SCHEMA)
    got = _results(q.run_suite(empty, "t", [q.min_rows(1), q.not_null("reading_date")]))
    assert got["min_rows"] == (1, 1, False) and got["not_null_reading_date"] == (0, 0, True)
    report = {row.rule: row.passed for row in Q.strict_schema_report(spark, empty, Q.DAILY_SCHEMA, Q.DAILY_VALUE_RULES).collect()}
    assert all(report.values())


def test_strict_schema_rejects_extra_and_retyped_columns(spark):
    df = spark.createDataFrame([], Q.DAILY_SCHEMA).withColumn("extra", F.lit(1)).withColumn("year", F.col("year").cast("string"))
    report = {row.rule: row.failed_count for row in Q.strict_schema_report(spark, df, Q.DAILY_SCHEMA, Q.DAILY_VALUE_RULES).collect()}
    assert report["schema_columns"] == 2


def test_gate_raises_on_any_failure(spark):
    df = spark.createDataFrame([(1,), (1,)], "id int")
    results = q.run_suite(df, "t", [q.unique("id")])
    with pytest.raises(q.QualityGateError):
        q.enforce_gate(results, "t")
    summary = q.gate_summary(results).collect()[0]
    assert (summary.checks_total, summary.checks_failed, summary.passed) == (1, 1, False)


def test_feed_freshness_levels(spark):
    feeds = spark.createDataFrame(
        [("readings", dt.datetime(2025, 3, 31, 23, 30)), ("events", dt.datetime(2025, 3, 31, 12)),
         ("profile", dt.datetime(2025, 3, 30)), ("type", dt.datetime(2025, 4, 2))],
        "feed string, newest timestamp",
    )
    got = {row.feed: (row.age_hours, row.status) for row in Q.feed_freshness(feeds, NOW).collect()}
    assert got == {"readings": (0.5, "ok"), "events": (12.0, "warn"), "profile": (48.0, "fail"), "type": (-24.0, "ok")}


def test_failure_cases_per_rule(spark):
    rows = [("a", None, 1, "2025-01-01T00:00:00Z", "Flat"), ("b", 2000, None, "nope", "flat "), ("c", 5, 1, None, None)]
    df = spark.createDataFrame(rows, "_id string, sgv bigint, date bigint, dateString string, direction string")
    got = sorted(tuple(x) for x in Q.reading_failure_cases(df).collect())
    assert got == [
        ("a", "sgv", "not_null", None),
        ("b", "date", "not_null", None),
        ("b", "date_string", "coerce", "nope"),
        ("b", "direction", "accepted", "flat "),
        ("b", "sgv", "range", "2000"),
        ("c", "date_string", "not_null", None),
    ]


SUITES = [
    (Q.quality_raw_repos_suite, "user_repos", Q.RAW_REPOS_SUITE),
    (Q.quality_raw_profile_suite, "user_profile", Q.RAW_PROFILE_SUITE),
]


def _duck_failed(scale, table, chk):
    con = duck(scale)
    c = chk.column
    if chk.kind == "not_null":
        sql = f"SELECT count(*) FROM {table} WHERE {c} IS NULL"
    elif chk.kind == "unique":
        sql = f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    elif chk.kind == "range":
        sql = f"SELECT count(*) FROM {table} WHERE {c} < {chk.low} OR {c} > {chk.high}"
    elif chk.kind == "pattern":
        sql = f"SELECT count(*) FROM {table} WHERE login IS NOT NULL AND NOT {RS.LOGIN_OK}"
    elif chk.kind == "min_rows":
        sql = f"SELECT CASE WHEN count(*) < {chk.min_rows} THEN 1 ELSE 0 END FROM {table}"
    return con.sql(sql).fetchall()[0][0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,table,checks", SUITES, ids=["repos", "profile"])
def test_raw_suites_match_duckdb(spark, scale, job, table, checks):
    got = _results(job(spark, data_dir(scale)))
    for chk in checks:
        assert got[chk.name][0] == _duck_failed(scale, table, chk), chk.name


def test_failure_report_is_bounded_and_ordered(spark):
    rows = [(f"id{i:02d}", None, 1, "2025-01-01T00:00:00Z", "Flat") for i in range(15)]
    df = spark.createDataFrame(rows, "_id string, sgv bigint, date bigint, dateString string, direction string")
    report = Q.failure_report(Q.reading_failure_cases(df))
    assert report["passed"] is False and len(report["first_cases"]) == 10
    assert [c[0] for c in report["first_cases"]] == [f"id{i:02d}" for i in range(10)]
    clean = spark.createDataFrame([("a", 100, 1, "2025-01-01T00:00:00Z", None)], df.schema)
    assert Q.failure_report(Q.reading_failure_cases(clean)) == {"passed": True, "first_cases": []}


def test_custom_rule_from_sql_text(spark):
    df = spark.createDataFrame([(1, 150, 3), (2, -120, 2), (3, 130, 9), (4, None, 1)], "id int, change int, minutes int")
    got = sorted(r.id for r in q.rule_violations(df, "abs(change) > 100 AND minutes <= 5", ["id"]).collect())
    assert got == [1, 2]


def test_parity_and_consistency_with_one_sided_groups(spark):
    src = spark.createDataFrame([("a",), ("a",), ("b",)], "p string")
    dst = spark.createDataFrame([("a",), ("a",), ("c",)], "p string")
    par = {r.p: (r.source_count, r.target_count, r.passed) for r in q.rowcount_parity(src, dst, "p").collect()}
    assert par == {"a": (2, 2, True), "b": (1, 0, False), "c": (0, 1, False)}
    stored = spark.createDataFrame([("x", 2), ("y", 5)], "day string, total bigint")
    facts = spark.createDataFrame([("x",), ("x",), ("z",), (None,)], "event_day string")
    con = {r.day: (r.stored_total, r.recomputed_total, r.passed) for r in q.aggregate_consistency(
        stored, "day", "total", facts, "event_day", F.count(F.lit(1)), key="day").collect()}
    assert con == {"x": (2, 2, True), "y": (5, None, False), "z": (None, 1, False)}
