"""Multi-step jobs: layered refreshes with quality gates, backfills and incremental updates.

Each refresh writes its tables layer by layer under one run folder and runs its blocking checks
on the stored tables before writing anything downstream of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.jobs import glucose as jg
from lakeworks.jobs import quality as jq
from lakeworks.jobs.activity import REPORT_ANCHOR as ACTIVITY_ANCHOR
from lakeworks.jobs.activity import load_event_batch
from lakeworks.jobs.glucose_refresh import by_month, update_glucose_tables
from lakeworks.jobs.loading import merge_snapshots, new_run_id
from lakeworks.jobs.repositories import AS_OF, load_snapshot_batch
from lakeworks.operators import quality as q
from lakeworks.operators.dedup import latest_per_key
from lakeworks.operators.loading import conform_to_schema, content_hash
from lakeworks.plans import activity as a
from lakeworks.plans import glucose as g
from lakeworks.plans import repositories as r
from lakeworks.session import use_utc, work_dir
from lakeworks.sources.landed import read_landed
from lakeworks.sources.serving import publish_tables
from lakeworks.sources.tables import (
    Scratch,
    merge_into_table,
    overwrite_changed_partitions,
    overwrite_partitions,
    read_table,
    try_read_table,
    write_table,
)

OVERVIEW_COLUMNS = [
    "reading_date", "reading_count", "avg_glucose_mg_dl", "time_in_range_pct", "estimated_a1c_pct",
    "coefficient_of_variation",
]


GLUCOSE_MARTS = ["mrt_glucose_readings", "mrt_glucose_overview", "mrt_glucose_hourly_patterns"]

#: Loads before each instant belong to one run each, and later ones to a last run.
RUN_ENDS = [dt.datetime(2024, 12, 27, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 13, tzinfo=dt.timezone.utc)]


# ---------------------------------------------------------------- glucose


def refresh_glucose_marts(
    spark: SparkSession,
    base: str,
    root: str | None = None,
    serving_url: str | None = None,
    serving_properties: dict | None = None,
) -> DataFrame:
    """Load readings, update the six glucose tables by layer behind blocking suites, publish.

    With a persistent `root`, only days whose stored readings changed since the last finished run are computed
    again, so a run that a gate or an error stopped leaves no day behind for the next one. With `serving_url` (JDBC),
    the gated marts are then dropped and recreated in the serving database. Returns the
    overview mart; empty when a blocking suite failed (nothing downstream of the failing table
    is written then).
    """
    use_utc(spark)
    root = root or work_dir(spark, "refresh_glucose_marts")
    _load_readings(spark, read_landed(spark, base, "glucose_entries"), root)
    try:
        update_glucose_tables(spark, root)
    except q.QualityGateError:
        return spark.createDataFrame([], jg.mrt_glucose_overview(spark, base).select(*OVERVIEW_COLUMNS).schema)
    marts = {name: read_table(spark, f"{root}/marts/{name}") for name in GLUCOSE_MARTS}
    if serving_url:
        publish_tables(marts, serving_url, serving_properties)
    return marts["mrt_glucose_overview"].select(*OVERVIEW_COLUMNS)


def _load_readings(spark: SparkSession, batch: DataFrame, root: str) -> None:
    jg.load_reading_batch(spark, batch, f"{root}/raw/glucose_entries", f"{root}/quarantine/glucose_entries")


def quality_reading_day_gate(
    spark: SparkSession, base: str, day: dt.date = dt.date(2025, 1, 15), root: str | None = None
) -> DataFrame:
    """Store the reading tables, check the partition of `day`, and publish that day's readings if all checks pass."""
    use_utc(spark)
    root = root or work_dir(spark, "quality_reading_day_gate")
    layers = {"fct_glucose_readings": "silver", "fct_daily_glucose_metrics": "gold", "mrt_glucose_readings": "marts", "mrt_glucose_overview": "marts"}
    tables = {name: f"{root}/{layer}/{name}" for name, layer in layers.items()}
    write_table(jg.fct_glucose_readings(spark, base), tables["fct_glucose_readings"], ["reading_date"])
    fct = read_table(spark, tables["fct_glucose_readings"])
    write_table(by_month(g.fct_daily_glucose_metrics(fct), "reading_date"), tables["fct_daily_glucose_metrics"], ["_month"])
    daily = read_table(spark, tables["fct_daily_glucose_metrics"]).drop("_month")
    write_table(g.mrt_glucose_readings(fct), tables["mrt_glucose_readings"], ["reading_date"])
    write_table(by_month(g.mrt_glucose_overview(daily, jg.REPORT_ANCHOR), "reading_date"), tables["mrt_glucose_overview"], ["_month"])

    results = jq.check_reading_day(spark, tables, day, f"{root}/quality/{day}")
    if results.where("not passed").isEmpty():
        of_day = read_table(spark, tables["mrt_glucose_readings"]).where(F.col("reading_date") == day)
        overwrite_partitions(spark, of_day, f"{root}/published/mrt_glucose_readings", "reading_date", [day])
    return results


def backfill_glucose_days(
    spark: SparkSession,
    base: str,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2025, 1, 31),
    root: str | None = None,
) -> DataFrame:
    """Load the reading days [start, end] in one job; partitions outside the range are untouched.

    A reading belongs to the day of its own time, so late deliveries land on their reading
    day. Every day of the range is rewritten in the readings table (a day left without rows is
    emptied); with a persistent `root`, other days keep their rows. Readings that fail a rule go to the
    load's quarantine, also those whose time can't be read and which so belong to no day.
    """
    use_utc(spark)
    root = root or work_dir(spark, "backfill_glucose_days")
    table, quarantine = f"{root}/raw/glucose_entries", f"{root}/quarantine/glucose_entries"
    checked = g.checked_readings(g.latest_readings(g.conform_readings(read_landed(spark, base, "glucose_entries"))))
    in_range = F.col("_partition_date").between(F.lit(start), F.lit(end))
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    run_id = F.lit(new_run_id())
    lineage = {"_record_id": content_hash(jg.RAW_CONTENT), "_run_id": run_id}
    passed = checked.where(F.size("_failed_rules") == 0).where(in_range).select(
        *g.LOADED_COLUMNS, *[column.alias(name) for name, column in lineage.items()]
    )
    failed = g.quarantined_readings(checked).where(in_range | F.col("_partition_date").isNull())
    failed = failed.withColumns({"_run_id": run_id, "_load_date": F.to_date("_ingested_at")})
    overwrite_partitions(spark, passed, table, "_partition_date", days)
    merge_into_table(spark, quarantine, failed, ["_id"], "_load_date")
    return read_table(spark, table).select(*g.LOADED_COLUMNS)


def incremental_daily_glucose_metrics(
    spark: SparkSession, base: str, cutoff: dt.datetime = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Update stored daily metrics from a new load by recomputing only the days it touches.

    The stored table stands in for earlier runs (loads before `cutoff`). Touched days are the
    reading days of the batch's rows plus the stored days of the ids it delivers again (a
    correction can move or drop a reading). Those days are recomputed from all readings and
    merged by reading_date, rewriting only the month partitions that hold them.
    """
    use_utc(spark)
    raw = read_landed(spark, base, "glucose_entries")
    early = raw.where(F.col("_ingested_at") < F.lit(cutoff))
    batch = raw.where(F.col("_ingested_at") >= F.lit(cutoff))
    table = f"{work_dir(spark, 'incremental_daily_glucose_metrics')}/gold/fct_daily_glucose_metrics"

    def daily_of(readings: DataFrame) -> DataFrame:
        return g.fct_daily_glucose_metrics(g.readings_by_day(g.stg_glucose_entries(readings)))

    write_table(by_month(daily_of(g.load_readings(early)), "reading_date"), table, ["_month"])

    batch_ids = batch.select("_id").distinct()
    touched = (
        g.conform_readings(batch).select(F.to_date("date_string").alias("reading_date"))
        .unionByName(g.load_readings(early).join(batch_ids, "_id", "left_semi").select(F.col("_partition_date").alias("reading_date")))
        .where(F.col("reading_date").isNotNull())
        .distinct()
    )
    # Touched days are calendar days: a small, bounded set.
    days = [row[0] for row in touched.collect()]
    recomputed = daily_of(g.load_readings(raw).where(F.col("_partition_date").isin(days)))
    keys = spark.createDataFrame([(d,) for d in days], "reading_date date")
    merge_into_table(spark, table, by_month(recomputed, "reading_date"), ["reading_date"], "_month", delete_keys=keys)
    return read_table(spark, table).select(
        "reading_date", "reading_count", "avg_glucose_mg_dl", "time_in_range_pct", "estimated_a1c_pct"
    )


def _load_order(raw: DataFrame) -> DataFrame:
    """One row per load with its position k in arrival order (_ingested_at, then _load_id).

    A window over loads, not rows: its size is the number of loads.
    """
    loads = raw.groupBy("_load_id").agg(F.max("_ingested_at").alias("_load_time"))
    return loads.withColumn("_k", F.row_number().over(Window.orderBy("_load_time", "_load_id")))


def replay_daily_glucose_strict(spark: SparkSession, base: str) -> DataFrame:
    """The daily table after hourly updates that only add days newer than the stored maximum.

    Computed in one job rather than one job per load. Per load k, the stored maximum before it
    is the greatest reading day of any valid staged version delivered by an earlier load (floor
    1900-01-01). A day d is first present at load f(d), the earliest load delivering a valid
    staged reading of d; it is stored then, from that load's readings of d, if d is newer than
    the maximum before f(d), and never revisited. Otherwise it is never stored.
    """
    use_utc(spark)
    raw = read_landed(spark, base, "glucose_entries")
    order = _load_order(raw)
    conformed = g.conform_readings(raw)
    versions = latest_per_key(conformed, ["_id", "_load_id"], g.LATEST_DELIVERY)
    lo, hi = g.PLAUSIBLE_GLUCOSE
    good = (
        versions.where((F.size(g.reading_rule_failures()) == 0) & F.col("sgv").between(lo, hi))
        .withColumn("reading_date", F.to_date("date_string"))
        .join(order.select("_load_id", "_k"), "_load_id")
    )
    per_load = good.groupBy("_k").agg(F.max("reading_date").alias("_maxday"))
    before = per_load.select(
        "_k",
        F.coalesce(
            F.max("_maxday").over(Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(dt.date(1900, 1, 1)),
        ).alias("_stored_max"),
    )
    first = good.groupBy("reading_date").agg(F.min("_k").alias("_k"))
    stored_days = first.join(before, "_k").where(F.col("reading_date") > F.col("_stored_max"))
    # One row per calendar day.
    frozen = good.join(F.broadcast(stored_days.select("reading_date", "_k")), ["reading_date", "_k"])
    daily = g.fct_daily_glucose_metrics(frozen.select("reading_date", F.col("sgv").alias("glucose_mg_dl")))
    return daily.select("reading_date", "reading_count", "avg_glucose_mg_dl")


def glucose_load_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Rows inserted and replaced per load when loads are upserted one after another by _id."""
    use_utc(spark)
    raw = read_landed(spark, base, "glucose_entries")
    order = _load_order(raw)
    per_id = raw.groupBy("_load_id", "_id").agg(F.count(F.lit(1)).alias("_rows"))
    keyed = per_id.join(order, "_load_id")
    first = keyed.groupBy("_id").agg(F.min("_k").alias("_first"))
    marked = keyed.join(first, "_id")
    return marked.groupBy("_load_id", "_load_time").agg(
        F.sum("_rows").alias("rows_in_batch"),
        F.count(F.lit(1)).alias("rows_inserted"),
        F.count_if(F.col("_first") < F.col("_k")).alias("rows_deleted"),
    ).select("_load_id", F.col("_load_time").alias("_ingested_at"), "rows_in_batch", "rows_inserted", "rows_deleted")


# Declared raw reading schema used by `conform_readings_to_schema`.
RAW_READING_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("sgv", T.LongType()),
        T.StructField("date", T.LongType()),
        T.StructField("date_string", T.TimestampType()),
        T.StructField("direction", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("utc_offset", T.LongType()),
        T.StructField("sys_time", T.TimestampType()),
        T.StructField("trend", T.LongType()),
        T.StructField("_load_id", T.StringType()),
        T.StructField("_record_id", T.StringType()),
    ]
)


def conform_readings_to_schema(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return conform_to_schema(read_landed(spark, base, "glucose_entries"), RAW_READING_SCHEMA)


# ---------------------------------------------------------------- activity and repositories


def refresh_activity_marts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load events, merge staging, facts and daily metrics, check them, then rebuild the marts.

    With a persistent `root`, a run only processes the load dates with content that no finished run
    has taken up: staging and facts of those load dates are merged by event id, and daily metrics
    are recomputed for the event dates the changed facts touch, then merged by activity date. Which
    loads are finished, and which dates still wait, is stored, so a stopped run is made up for by
    the next. A late file never replaces an event of a later load.
    Row-count parity and daily-total consistency must pass before the marts are written.
    """
    use_utc(spark)
    root = root or work_dir(spark, "refresh_activity_marts")
    load_event_batch(spark, read_landed(spark, base, "user_events"), f"{root}/raw/user_events")
    update_activity_tables(spark, root)
    return read_table(spark, f"{root}/marts/mrt_activity_overview").select(
        "activity_date", "total_events", "total_events_7d_avg", "streak_length", "activity_level"
    )


def update_activity_tables(spark: SparkSession, root: str, gate: bool = True) -> None:
    """Bring the activity tables under `root` up to date with its raw events, as `refresh_activity_marts` describes.

    The results of the checks are stored under `quality/`, by run; without `gate` they don't keep the marts from being written.
    """
    events = read_table(spark, f"{root}/raw/user_events")
    # Load dates are calendar days: a small, bounded set.
    done_t, waiting_t = f"{root}/state/finished_loads", f"{root}/state/waiting_dates"
    loads = events.select("_run_id", "_partition_date").distinct()
    done = try_read_table(spark, done_t)
    if done is not None:
        loads = loads.join(done, "_run_id", "left_anti")
    loads = loads.collect()
    load_dates, runs = sorted({r[1] for r in loads}), sorted({r[0] for r in loads})
    stg_t, fct_t, daily_t = (f"{root}/silver/stg_activity_events", f"{root}/gold/fct_activity_events",
                             f"{root}/gold/fct_daily_activity_metrics")
    if load_dates:
        stg_new = a.stg_activity_events(events.where(F.col("_partition_date").isin(load_dates)))
        stored = try_read_table(spark, stg_t)
        if stored is not None:
            later = stored.select("event_id", F.col("_partition_date").alias("_stored_date"))
            stg_new = stg_new.join(later, "event_id", "left").where(
                "_stored_date is null or _stored_date <= _partition_date"
            ).drop("_stored_date")
        with Scratch(spark, "activity-staging") as scratch:  # every step of the merge reads the rows
            merge_into_table(spark, stg_t, scratch.stage(stg_new), ["event_id"], "_partition_date")
        stg = read_table(spark, stg_t)
        fct_new = a.fct_activity_events(stg.where(F.col("_partition_date").isin(load_dates)))
        old = try_read_table(spark, fct_t)
        touched = fct_new.select("event_id", "event_date")
        if old is not None:
            before = old.select("event_id", F.col("event_date").alias("_old_date"))
            touched = touched.join(before, "event_id", "left").select(F.explode(F.array("event_date", "_old_date")).alias("event_date"))
        touched = touched.select("event_date")
        touched = touched.where(F.col("event_date").isNotNull()).distinct()
        write_table(touched, waiting_t, mode="append")  # before the facts change, so that a stop loses none
        days = [r[0] for r in read_table(spark, waiting_t).distinct().collect()]
        merge_into_table(spark, fct_t, fct_new, ["event_id"], "_partition_date")
        fct = read_table(spark, fct_t)
        daily_new = a.fct_daily_activity_metrics(fct.where(F.col("event_date").isin(days)))
        keys = spark.createDataFrame([(d,) for d in days], "activity_date date")
        merge_into_table(spark, daily_t, by_month(daily_new, "activity_date"), ["activity_date"], "_month", delete_keys=keys)
        write_table(spark.createDataFrame([(run,) for run in runs], "_run_id string"), done_t, mode="append")
        write_table(spark.createDataFrame([], "event_date date"), waiting_t)
    stg, fct, daily = read_table(spark, stg_t), read_table(spark, fct_t), read_table(spark, daily_t).drop("_month")

    failed = F.count_if(~F.col("passed"))
    results = [
        report.agg(
            F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), failed.alias("failed_count"),
            F.count(F.lit(1)).alias("total_count"), (failed == 0).alias("passed"), F.lit(rule).alias("rule"),
        )
        for name, table, rule, report in (
            ("rowcount_parity", "fct_activity_events", "as many events as staged on each load date", a.event_rowcount_parity(stg, fct)),
            ("daily_consistency", "fct_daily_activity_metrics", "daily totals equal the events", a.daily_activity_consistency(daily, fct)),
        )
    ]
    results_t = f"{root}/quality/{new_run_id()}/activity"
    write_table(results[0].unionByName(results[1]), results_t)
    if gate:
        q.enforce_gate(read_table(spark, results_t), "activity tables")
    write_table(a.mrt_contribution_patterns(fct, ACTIVITY_ANCHOR), f"{root}/marts/mrt_contribution_patterns")
    write_table(a.mrt_activity_overview(daily, ACTIVITY_ANCHOR), f"{root}/marts/mrt_activity_overview")


def recover_stopped_refreshes(
    spark: SparkSession, base: str, ends: Sequence[dt.datetime] = RUN_ENDS, stopped: Sequence[int] = (2,), root: str | None = None
) -> DataFrame:
    """Daily readings and events after several runs of both refreshes, of which some stop once the raw tables are written.

    Run 1 gets the loads before the first of `ends`, and so on; the last run gets the rest. The next run that
    isn't `stopped` takes up what the stopped ones loaded. Checks are stored and stop no run.
    """
    use_utc(spark)
    root = root or work_dir(spark, "recover_stopped_refreshes")
    of_run = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("_ingested_at"))) + 1
    readings, events = (read_landed(spark, base, table) for table in ("glucose_entries", "user_events"))
    for run in range(1, len(ends) + 2):
        with Scratch(spark, "run-readings") as scratch:  # every step of the load reads this run's rows, not the whole feed
            _load_readings(spark, scratch.stage(readings.where(of_run == run)), root)
        load_event_batch(spark, events.where(of_run == run), f"{root}/raw/user_events")
        if run not in stopped:
            update_glucose_tables(spark, root, gate=False)
            update_activity_tables(spark, root, gate=False)
    glucose = read_table(spark, f"{root}/gold/fct_daily_glucose_metrics").withColumnRenamed("reading_date", "day")
    activity = read_table(spark, f"{root}/gold/fct_daily_activity_metrics").withColumnRenamed("activity_date", "day")
    return glucose.select("day", "reading_count", "avg_glucose_mg_dl").join(
        activity.select("day", "total_events", "unique_contributors_count"), "day", "full_outer"
    )


def refresh_repository_marts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Check the landed snapshots, then merge the history, and refresh stats and language tables.

    The history keeps the newest snapshot of each repository and load date (see `merge_snapshots`). Stats and
    language facts are recomputed for the load dates in the landed batch, and partitions that stay the
    same are not rewritten; the ranked distribution is rebuilt (its rank spans every load date). The raw
    suite runs first and its results are stored with the run; landed snapshots repeat ids by
    design, so its uniqueness rule reports rather than blocks here.
    """
    use_utc(spark)
    root = root or work_dir(spark, "refresh_repository_marts")
    landed = read_landed(spark, base, "user_repos")
    jq.record_results(
        spark, landed, q.run_suite(landed, "user_repos", jq.RAW_REPOS_SUITE), jq.RAW_REPOS_SUITE,
        f"{root}/quality/user_repos",
    )
    hist_t, stats_t = f"{root}/silver/stg_repository_history", f"{root}/gold/fct_repository_stats"
    langs_t, dist_t = f"{root}/gold/fct_repository_languages", f"{root}/marts/mrt_language_distribution"
    dates = _merge_history(spark, landed.select(*r.REPO_COLUMNS), f"{root}/raw/repository_snapshots", hist_t, r.stg_repository_history)
    of_batch = F.col("_partition_date").isin(dates)
    stats = r.fct_repository_stats(read_table(spark, hist_t).where(of_batch), AS_OF)
    overwrite_changed_partitions(spark, stats, stats_t, "_partition_date", dates)
    stats = read_table(spark, stats_t)
    overwrite_changed_partitions(spark, r.fct_repository_languages(stats.where(of_batch)), langs_t, "_partition_date", dates)
    write_table(r.mrt_language_distribution(stats), dist_t)
    return read_table(spark, dist_t).select("primary_language", "_partition_date", "repository_count", "popularity_rank")


def _merge_history(spark: SparkSession, snapshots: DataFrame, versions: str, history: str, model) -> list:
    return merge_snapshots(
        spark, snapshots, versions=versions, history=history, model=model,
        keys=["id", "_partition_date"], order=r.LOAD_ORDER, partition_col="_partition_date",
    )


def refresh_profile_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Store the landed profile snapshots load date by load date and return the whole stored history.

    Dates can run again or in another order: current profiles and history end the same.
    """
    use_utc(spark)
    root = root or work_dir(spark, "refresh_profile_history")
    landed = read_landed(spark, base, "user_profile")
    for day in sorted(row[0] for row in landed.select("_partition_date").distinct().collect()):
        store_profile_snapshots(spark, landed.where(F.col("_partition_date") == day), root)
    return read_table(spark, f"{root}/silver/stg_profile_history")


def store_profile_snapshots(spark: SparkSession, snapshots: DataFrame, root: str) -> None:
    """One run of the profile job: update the current profiles, check them, then merge the history.

    Failing profiles wait in the quarantine, so the checks' results are stored and stop no run.
    """
    run_id, current_t = new_run_id(), f"{root}/raw/user_profile"
    load_snapshot_batch(spark, snapshots, current_t, f"{root}/quarantine/user_profile", "profile", run_id)
    current = try_read_table(spark, current_t)
    if current is not None:
        results = q.run_suite(current, "user_profile", jq.RAW_PROFILE_SUITE)
        jq.record_results(spark, current, results, jq.RAW_PROFILE_SUITE, f"{root}/quality/user_profile/_run_id={run_id}")
    _merge_history(
        spark, snapshots.select(*r.PROFILE_COLUMNS), f"{root}/raw/profile_snapshots", f"{root}/silver/stg_profile_history", r.stg_profile_history
    )
