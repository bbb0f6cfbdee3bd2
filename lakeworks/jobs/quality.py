"""Quality suites, validation reports, freshness and contract checks; each takes (spark, base).

Suites are blocking: pipelines call `enforce_gate` on their results before writing downstream.
Each suite job also records its results, with rule text and up to ten failing sample values
per failing check, in a results table under the run folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.calendar import hours_between, parse_iso8601
from lakeworks.jobs import activity as ja
from lakeworks.jobs import glucose as jg
from lakeworks.operators import quality as q
from lakeworks.operators.dedup import latest_per_key
from lakeworks.plans import activity as a
from lakeworks.plans import glucose as g
from lakeworks.plans import repositories as r
from lakeworks.session import use_utc, work_dir
from lakeworks.sources.landed import LANDED_SCHEMAS, landed_path, read_landed
from lakeworks.sources.tables import Scratch, read_table, write_table

NOW = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)  # instant freshness is measured at
RESULT_COLUMNS = ["check_name", "table_name", "failed_count", "total_count", "passed"]

# ---------------------------------------------------------------- suite definitions

READINGS_SUITE = [
    q.not_null("entry_id"), q.not_null("glucose_mg_dl"), q.not_null("reading_timestamp"),
    q.unique("entry_id"), q.in_range("glucose_mg_dl", 20, 600), q.in_range("hour_of_day", 0, 23),
    q.freshness("reading_timestamp", 24), q.min_rows(1),
]
DAILY_SUITE = [
    q.not_null("reading_date"), q.not_null("reading_count"), q.not_null("avg_glucose_mg_dl"),
    q.unique("reading_date"), q.in_range("avg_glucose_mg_dl", 20, 600),
    q.in_range("time_in_range_pct", 0, 100), q.min_rows(1),
]
MART_READINGS_SUITE = [
    q.not_null("entry_id", "mr_not_null_entry_id"), q.not_null("glucose_mg_dl", "mr_not_null_glucose_mg_dl"),
    q.not_null("reading_timestamp", "mr_not_null_reading_timestamp"),
    q.not_null("reading_date", "mr_not_null_reading_date"), q.unique("entry_id", "mr_unique_entry_id"),
    q.in_range("glucose_mg_dl", 20, 600, "mr_range_glucose_mg_dl"), q.min_rows(1, "mr_min_rows"),
]
MART_OVERVIEW_SUITE = [
    q.not_null("reading_date", "mo_not_null_reading_date"), q.not_null("reading_count", "mo_not_null_reading_count"),
    q.not_null("time_in_range_pct", "mo_not_null_time_in_range_pct"),
    q.unique("reading_date", "mo_unique_reading_date"),
    q.in_range("time_in_range_pct", 0, 100, "mo_range_time_in_range_pct"), q.min_rows(1, "mo_min_rows"),
]
MART_HOURLY_SUITE = [
    q.not_null("hour_of_day", "mh_not_null_hour_of_day"), q.not_null("reading_count", "mh_not_null_reading_count"),
    q.in_range("hour_of_day", 0, 23, "mh_range_hour_of_day"), q.min_rows(1, "mh_min_rows"),
]
RAW_EVENTS_SUITE = [q.not_null("id"), q.not_null("type"), q.not_null("created_at"), q.unique("id"), q.min_rows(1)]
RAW_REPOS_SUITE = [
    q.not_null("id"), q.not_null("name"), q.not_null("created_at"), q.unique("id"),
    q.in_range("stargazers_count", 0, 1_000_000), q.in_range("forks_count", 0, 100_000), q.min_rows(1),
]
RAW_PROFILE_SUITE = [
    q.not_null("id"), q.not_null("login"), q.unique("id"), q.pattern("login", r.LOGIN_PATTERN),
    q.in_range("followers", 0, 1_000_000), q.in_range("following", 0, 10_000),
]


def record_results(spark: SparkSession, df: DataFrame, results: DataFrame, checks, folder: str) -> DataFrame:
    """Store a suite's results with up to ten failing samples per failing check; return them."""
    rows = results.collect()  # one small row per check
    by_name = {c.name: c for c in checks}
    samples = {row.check_name: q.failing_samples(df, by_name[row.check_name]) for row in rows if not row.passed}
    schema = T.StructType(q.RESULT_SCHEMA.fields + [T.StructField("samples", T.ArrayType(T.StringType()))])
    table = spark.createDataFrame([(*tuple(r_), samples.get(r_.check_name, [])) for r_ in rows], schema)
    write_table(table, folder)
    return spark.read.parquet(folder).select(*RESULT_COLUMNS)


def _suite(spark, df, table_name, checks, job) -> DataFrame:
    results = q.run_suite(df, table_name, checks, now=F.lit(NOW))
    return record_results(spark, df, results, checks, f"{work_dir(spark, job)}/quality/{table_name}")


def glucose_readings_suite(fct: DataFrame) -> DataFrame:
    return q.run_suite(fct, "fct_glucose_readings", READINGS_SUITE, now=F.lit(NOW))


def glucose_daily_suite(daily: DataFrame) -> DataFrame:
    return q.run_suite(daily, "fct_daily_glucose_metrics", DAILY_SUITE)


def glucose_marts_suite(readings: DataFrame, overview: DataFrame, hourly: DataFrame) -> DataFrame:
    return (
        q.run_suite(readings, "mrt_glucose_readings", MART_READINGS_SUITE)
        .unionByName(q.run_suite(overview, "mrt_glucose_overview", MART_OVERVIEW_SUITE))
        .unionByName(q.run_suite(hourly, "mrt_glucose_hourly_patterns", MART_HOURLY_SUITE))
    )


#: Checks of the tables that hold rows for each reading day.
DAY_SUITES = {
    "fct_glucose_readings": READINGS_SUITE, "fct_daily_glucose_metrics": DAILY_SUITE,
    "mrt_glucose_readings": MART_READINGS_SUITE, "mrt_glucose_overview": MART_OVERVIEW_SUITE,
}


def check_reading_day(spark: SparkSession, tables: dict[str, str], day: dt.date, folder: str) -> DataFrame:
    """Run the suites on one `reading_date` of the stored `tables` (name: path) and store the results in `folder`.

    The day is a filter on the partition column, so no other day's files are read or counted. Readings must be
    fresh at the end of the day. Tables partitioned by `_month` are cut to the day's month first.
    """
    midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    found = None
    for name, path in tables.items():
        rows = read_table(spark, path)
        if "_month" in rows.columns:
            rows = rows.where(F.col("_month") == day.replace(day=1)).drop("_month")
        rows = rows.where(F.col("reading_date") == day)
        results = q.run_suite(rows, name, DAY_SUITES[name], now=F.lit(midnight))
        results = record_results(spark, rows, results, DAY_SUITES[name], f"{folder}/{name}")
        found = results if found is None else found.unionByName(results)
    return found.select("table_name", "check_name", F.lit(day).alias("partition_key"), "failed_count", "total_count", "passed")


def quality_glucose_readings_suite(spark, base):
    fct = jg.fct_glucose_readings(spark, base)
    return _suite(spark, fct, "fct_glucose_readings", READINGS_SUITE, "quality_glucose_readings_suite")


def quality_daily_glucose_suite(spark, base):
    daily = jg.fct_daily_glucose_metrics(spark, base)
    return _suite(spark, daily, "fct_daily_glucose_metrics", DAILY_SUITE, "quality_daily_glucose_suite")


def quality_glucose_marts_suite(spark, base):
    stg = g.stg_glucose_entries(jg.loaded_readings(spark, base))
    mr = g.mrt_glucose_readings(g.fct_glucose_readings(stg))
    mo = g.mrt_glucose_overview(g.fct_daily_glucose_metrics(g.readings_by_day(stg)), jg.REPORT_ANCHOR)
    mh = g.mrt_glucose_hourly_patterns(g.readings_calendar(stg), jg.REPORT_ANCHOR)
    job = "quality_glucose_marts_suite"
    parts = [
        _suite(spark, mr, "mrt_glucose_readings", MART_READINGS_SUITE, job),
        _suite(spark, mo, "mrt_glucose_overview", MART_OVERVIEW_SUITE, job),
        _suite(spark, mh, "mrt_glucose_hourly_patterns", MART_HOURLY_SUITE, job),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quality_raw_events_suite(spark, base):
    return _suite(spark, ja.events(spark, base), "user_events", RAW_EVENTS_SUITE, "quality_raw_events_suite")


def quality_raw_repos_suite(spark, base):
    use_utc(spark)
    repos = read_landed(spark, base, "user_repos")
    return _suite(spark, repos, "user_repos", RAW_REPOS_SUITE, "quality_raw_repos_suite")


def quality_raw_profile_suite(spark, base):
    use_utc(spark)
    prof = read_landed(spark, base, "user_profile")
    return _suite(spark, prof, "user_profile", RAW_PROFILE_SUITE, "quality_raw_profile_suite")


def quality_gate_rollup(spark, base):
    """One verdict over every suite: any failed (or NULL) check blocks downstream writes."""
    stg = g.stg_glucose_entries(jg.loaded_readings(spark, base))
    fct = g.fct_glucose_readings(stg)
    daily = g.fct_daily_glucose_metrics(g.readings_by_day(stg))
    mr = g.mrt_glucose_readings(fct)
    mo = g.mrt_glucose_overview(daily, jg.REPORT_ANCHOR)
    mh = g.mrt_glucose_hourly_patterns(g.readings_calendar(stg), jg.REPORT_ANCHOR)
    results = (
        glucose_readings_suite(fct)
        .unionByName(glucose_daily_suite(daily))
        .unionByName(glucose_marts_suite(mr, mo, mh))
        .unionByName(q.run_suite(ja.events(spark, base), "user_events", RAW_EVENTS_SUITE))
        .unionByName(q.run_suite(read_landed(spark, base, "user_repos"), "user_repos", RAW_REPOS_SUITE))
        .unionByName(q.run_suite(read_landed(spark, base, "user_profile"), "user_profile", RAW_PROFILE_SUITE))
    )
    return q.gate_summary(results)


# ---------------------------------------------------------------- tests declared for the glucose models


def _tests(not_null: str, unique: str = "", **accepted) -> list[q.Check]:
    """Checks named "<column> <test>"."""
    found = [q.not_null(c, f"{c} not_null") for c in not_null.split()] + [q.unique(c, f"{c} unique") for c in unique.split()]
    return found + [q.accepted(c, values, f"{c} accepted_values") for c, values in accepted.items()]


GLUCOSE_MODEL_TESTS = {
    "stg_glucose_entries": _tests(
        "entry_id glucose_mg_dl reading_timestamp device reading_type _ingested_at", "entry_id", direction=g.DIRECTIONS
    ),
    "fct_glucose_readings": _tests(
        "entry_id glucose_mg_dl reading_timestamp glucose_category is_in_range reading_date hour_of_day", "entry_id",
        glucose_category=["hypoglycemia", "in_range", "hyperglycemia_mild", "hyperglycemia_severe"],
        is_in_range=[0, 1], hour_of_day=range(24),
    ),
    "fct_daily_glucose_metrics": _tests(
        "reading_date day_name day_of_week week_of_year month year reading_count", "reading_date",
        day_name=["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"],
        day_of_week=range(1, 8), month=range(1, 13),
    ),
    "mrt_glucose_readings": _tests("entry_id glucose_mg_dl reading_timestamp glucose_category is_in_range reading_date", "entry_id"),
    "mrt_glucose_overview": _tests("reading_date reading_count", "reading_date"),
    "mrt_glucose_hourly_patterns": _tests("hour_of_day reading_count", hour_of_day=range(24)),
}


def run_glucose_model_tests(spark: SparkSession, base: str) -> DataFrame:
    """Run every test declared for the glucose models; one row per test.

    Each model is computed once, from the stored one before it, and all its row rules are counted in one pass. The stored results
    also hold up to ten failing samples per test.
    """
    folder = f"{work_dir(spark, 'run_glucose_model_tests')}/quality"
    with Scratch(spark, "glucose-models") as scratch:
        models = {"stg_glucose_entries": scratch.stage(g.stg_glucose_entries(jg.loaded_readings(spark, base)))}
        fct = models["fct_glucose_readings"] = scratch.stage(g.fct_glucose_readings(models["stg_glucose_entries"]))
        daily = models["fct_daily_glucose_metrics"] = scratch.stage(g.fct_daily_glucose_metrics(fct))
        mart = models["mrt_glucose_readings"] = g.mrt_glucose_readings(fct)  # the same rows with fewer columns
        models["mrt_glucose_overview"] = scratch.stage(g.mrt_glucose_overview(daily, jg.REPORT_ANCHOR))
        models["mrt_glucose_hourly_patterns"] = scratch.stage(g.mrt_glucose_hourly_patterns(mart, jg.REPORT_ANCHOR))
        return run_model_tests(spark, models, folder)


def run_model_tests(spark: SparkSession, models: dict[str, DataFrame], folder: str) -> DataFrame:
    """Run the declared tests of the given models and store their results, with samples, in `folder`."""
    found = None
    for name, rows in models.items():
        tests = GLUCOSE_MODEL_TESTS[name]
        results = record_results(spark, rows, q.run_suite(rows, name, tests), tests, f"{folder}/{name}")
        found = results if found is None else found.unionByName(results)
    column, test = (F.split_part("check_name", F.lit(" "), F.lit(i)) for i in (1, 2))
    return found.select(
        F.col("table_name").alias("model"), column.alias("column_name"), test.alias("test"), "failed_count", "total_count", "passed"
    )


# ---------------------------------------------------------------- declared schemas of the raw activity tables


def _declared(texts: str, optional_texts: str, counts: str) -> list[q.DeclaredColumn]:
    """A unique `id`, texts that may or may not be NULL, and counts of zero or more."""
    return [
        q.DeclaredColumn("id", T.LongType(), unique=True),
        *[q.DeclaredColumn(c, T.StringType()) for c in texts.split()],
        *[q.DeclaredColumn(c, T.StringType(), nullable=True) for c in optional_texts.split()],
        *[q.DeclaredColumn(c, T.LongType(), low=0) for c in counts.split()],
    ]


RAW_ACTIVITY_SCHEMAS = {
    "user_events": _declared("", "type created_at actor__login repo__name", ""),
    "user_repos": _declared("name full_name created_at updated_at", "language", "stargazers_count forks_count"),
    "user_profile": _declared("login created_at", "name", "followers following public_repos"),
}


def check_raw_activity_schemas(spark: SparkSession, base: str) -> DataFrame:
    """Check the loaded events, repositories and profiles column by column; one row per declared column."""
    use_utc(spark)
    tables = {
        "user_events": a.loaded_events(read_landed(spark, base, "user_events"), a.MODEL_COLUMNS),
        "user_repos": r.loaded_repos(read_landed(spark, base, "user_repos")),
        "user_profile": r.loaded_profiles(read_landed(spark, base, "user_profile")),
    }
    return raw_schema_report(spark, tables, work_dir(spark, "check_raw_activity_schemas"))


def raw_schema_report(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Check tables against `RAW_ACTIVITY_SCHEMAS`; results with up to ten failing samples are stored under `root`."""
    found = None
    with Scratch(spark, "raw-schemas") as scratch:
        for name, table in tables.items():
            declared = RAW_ACTIVITY_SCHEMAS[name]
            rows = scratch.stage(table.select(*[d.name for d in declared if d.name in table.columns]))
            checks = q.column_checks(rows, declared)
            results = record_results(spark, rows, q.run_suite(rows, name, checks), checks, f"{root}/quality/{name}")
            write_table(q.column_report(rows, name, declared, results), f"{root}/columns/{name}")
            report = read_table(spark, f"{root}/columns/{name}")
            found = report if found is None else found.unionByName(report)
    return found


# ---------------------------------------------------------------- validation reports


def reading_failure_cases(latest: DataFrame) -> DataFrame:
    """One row per failing (_id, column, check) of the raw reading schema, after coercion."""
    text = F.col("dateString")
    parsed = parse_iso8601(text)
    sgv, direction = F.col("sgv"), F.col("direction")

    def case(column: str, check: str, failing: Column, value: Column) -> Column:
        return F.when(
            failing,
            F.struct(F.lit(column).alias("column"), F.lit(check).alias("check"), value.cast("string").alias("failure_case")),
        )

    cases = F.array(
        case("sgv", "not_null", sgv.isNull(), F.lit(None)),
        case("sgv", "range", sgv.isNotNull() & ~sgv.between(*g.RAW_SGV_RANGE), sgv),
        case("date", "not_null", F.col("date").isNull(), F.lit(None)),
        case("date_string", "not_null", text.isNull(), F.lit(None)),
        case("date_string", "coerce", text.isNotNull() & parsed.isNull(), text),
        case("direction", "accepted", direction.isNotNull() & ~direction.isin(g.DIRECTIONS), direction),
    )
    return latest.select("_id", F.inline(F.filter(cases, lambda x: x.isNotNull())))


def failure_report(cases: DataFrame, first: int = 10) -> dict:
    """Pass or fail of a validation, with its first `first` failure cases by _id (a bounded sample)."""
    sample = cases.orderBy("_id", "column", "check").limit(first).collect()
    return {"passed": not sample, "first_cases": [tuple(r) for r in sample]}


def _latest_raw(spark, base):
    return latest_per_key(read_landed(spark, base, "glucose_entries"), ["_id"], g.RAW_DELIVERY)


def raw_reading_failure_cases(spark, base):
    use_utc(spark)
    return reading_failure_cases(_latest_raw(spark, base))


def raw_reading_failures_by_column(spark, base):
    use_utc(spark)
    latest = _latest_raw(spark, base)
    evaluated = latest.agg(F.count(F.lit(1))).scalar()  # scalar subquery
    by_col = reading_failure_cases(latest).groupBy("column").agg(F.count(F.lit(1)).alias("failures"))
    return by_col.withColumn("rows_evaluated", evaluated)


# Declared columns and types of the daily glucose metrics.
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("reading_date", T.DateType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("reading_count", T.LongType()),
        T.StructField("avg_glucose_mg_dl", T.DoubleType()),
        T.StructField("min_glucose_mg_dl", T.LongType()),
        T.StructField("max_glucose_mg_dl", T.LongType()),
        T.StructField("stddev_glucose_mg_dl", T.DoubleType()),
        T.StructField("time_in_range_pct", T.DoubleType()),
        T.StructField("time_below_range_pct", T.DoubleType()),
        T.StructField("time_above_range_pct", T.DoubleType()),
        T.StructField("estimated_a1c_pct", T.DoubleType()),
    ]
)

DAILY_VALUE_RULES = [
    q.unique("reading_date", "reading_date_unique"),
    q.in_range("day_of_week", 1, 7, "day_of_week_range"),
    q.in_range("week_of_year", 1, 53, "week_of_year_range"),
    q.in_range("month", 1, 12, "month_range"),
    q.in_range("year", 2000, 2100, "year_range"),
    q.in_range("reading_count", 0, None, "reading_count_range"),
    q.in_range("avg_glucose_mg_dl", 0, 1000, "avg_glucose_mg_dl_range"),
    q.in_range("min_glucose_mg_dl", 0, 1000, "min_glucose_mg_dl_range"),
    q.in_range("max_glucose_mg_dl", 0, 1000, "max_glucose_mg_dl_range"),
    q.in_range("stddev_glucose_mg_dl", 0, None, "stddev_glucose_mg_dl_range"),
    q.in_range("time_in_range_pct", 0, 100, "time_in_range_pct_range"),
    q.in_range("time_below_range_pct", 0, 100, "time_below_range_pct_range"),
    q.in_range("time_above_range_pct", 0, 100, "time_above_range_pct_range"),
    q.in_range("estimated_a1c_pct", 0, 20, "estimated_a1c_pct_range"),
]


def strict_schema_report(spark: SparkSession, df: DataFrame, declared: T.StructType, rules) -> DataFrame:
    """Strict validation: the schema rule, then every value rule that applies to the columns."""
    schema_failed = q.strict_schema_failures(df, declared)
    present = set(df.columns)
    usable = [c for c in rules if c.column in present]
    values = q.run_suite(df, "daily", usable).select(F.col("check_name").alias("rule"), "failed_count", "passed")
    head = spark.createDataFrame(
        [("schema_columns", schema_failed, schema_failed == 0)], "rule string, failed_count bigint, passed boolean"
    )
    return head.unionByName(values)


def quality_daily_strict_schema(spark, base):
    daily = jg.fct_daily_glucose_metrics(spark, base)
    return strict_schema_report(spark, daily, DAILY_SCHEMA, DAILY_VALUE_RULES)


# ---------------------------------------------------------------- freshness and contracts

# Feeds with (warn, fail) hours.
FEED_LIMITS = {
    "readings": (1, 24), "events": (6, 24), "repos": (6, 24), "profile": (6, 24),
    "creature": (168, 336), "type": (720, 1440), "ability": (720, 1440), "move": (720, 1440),
    "generation": (720, 1440),
}


def feed_freshness(newest: DataFrame, now: dt.datetime) -> DataFrame:
    """Status per feed from (feed, newest): fail past the fail hours, warn past warn, else ok."""
    limits = F.create_map(*[x for k, (w, f) in FEED_LIMITS.items() for x in (F.lit(k), F.array(F.lit(w), F.lit(f)))])
    age = hours_between(F.col("newest"), F.lit(now))
    lim = limits[F.col("feed")]
    return newest.select(
        "feed",
        "newest",
        age.alias("age_hours"),
        F.when(age > lim[1], "fail").when(age > lim[0], "warn").otherwise("ok").alias("status"),
    )


def check_feed_freshness(spark, base):
    use_utc(spark)

    def newest(table, feed):
        return read_landed(spark, base, table).agg(F.max("_ingested_at").alias("newest")).select(
            F.lit(feed).alias("feed"), "newest"
        )

    pages = read_landed(spark, base, "catalog_pages").groupBy(F.col("resource").alias("feed")).agg(
        F.max("fetched_at").alias("newest")
    )
    feeds = (
        newest("glucose_entries", "readings")
        .unionByName(newest("user_events", "events"))
        .unionByName(newest("user_repos", "repos"))
        .unionByName(newest("user_profile", "profile"))
        .unionByName(pages.where(F.col("feed").isin(list(FEED_LIMITS))))
    )
    return feed_freshness(feeds, NOW)


def reading_contract(loaded: DataFrame, now: dt.datetime, max_age_hours: float = 2.0, quality: float = 0.99) -> DataFrame:
    """Contract verdict: sgv is an integer column, >= 99 % valid rows, data no older than 2 h."""
    schema_ok = any(f.name == "sgv" and isinstance(f.dataType, (T.LongType, T.IntegerType)) for f in loaded.schema.fields)
    sgv = F.col("sgv")
    agg = loaded.agg(
        F.avg(F.when(sgv.isNotNull() & sgv.between(20, 600), 1.0).otherwise(0.0)).alias("valid_share"),
        F.max("date_string").alias("_newest"),
    )
    fresh = hours_between(F.col("_newest"), F.lit(now))
    return agg.select(
        F.lit(schema_ok).alias("schema_ok"),
        "valid_share",
        fresh.alias("freshness_hours"),
        (F.lit(schema_ok) & (F.col("valid_share") >= quality) & (fresh <= max_age_hours)).alias("passed"),
    )


def check_reading_contract(spark, base):
    return reading_contract(jg.loaded_readings(spark, base), NOW)


# ---------------------------------------------------------------- table statistics


def table_file_stats(spark: SparkSession, base: str) -> DataFrame:
    """File, row and byte counts per landed table, from each row's file metadata."""
    use_utc(spark)
    parts = []
    for name in LANDED_SCHEMAS:
        df = spark.read.schema(LANDED_SCHEMAS[name]).parquet(landed_path(base, name))
        per_file = df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path", "file_size").agg(
            F.count(F.lit(1)).alias("rows")
        )
        parts.append(
            per_file.agg(
                F.count(F.lit(1)).alias("file_count"),
                F.sum("rows").alias("row_count"),
                F.sum("file_size").alias("total_bytes"),
            ).select(F.lit(name).alias("table_name"), "file_count", "row_count", "total_bytes")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
