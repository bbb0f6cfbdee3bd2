"""The stored glucose tables, brought up to date from whatever the raw table gained since the last finished run.

Each finished run stores a summary of every raw partition it has seen. A day whose raw rows no longer match
its summary is open, whichever run loaded them and wherever that run stopped. Only open days are staged,
computed and merged again, together with the next readings after them, whose change depends on them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.calendar import utc_date
from lakeworks.jobs import quality as jq
from lakeworks.jobs.glucose import REPORT_ANCHOR
from lakeworks.jobs.loading import new_run_id
from lakeworks.jobs.reading_mart import places_of, readings_at, with_place
from lakeworks.operators import quality as q
from lakeworks.plans import glucose as g
from lakeworks.sources.tables import Scratch, overwrite_partitions, read_table, try_read_table, write_table


def by_month(daily: DataFrame, day: str) -> DataFrame:
    """Add `_month` (first day of the month): daily tables hold one row per day, so they are
    partitioned by month and a merge rewrites only the months it touches."""
    return daily.withColumn("_month", F.trunc(day, "month"))


def summaries(raw: DataFrame) -> dict[dt.date, tuple[int, str]]:
    """Row count and sum of row hashes for each partition of a raw table: one entry for each calendar day."""
    row = F.xxhash64("_record_id", "_run_id").cast("decimal(20,0)")
    totals = raw.groupBy("_partition_date").agg(F.count(F.lit(1)), F.sum(row).cast("string"))
    return {day: (rows, hashes) for day, rows, hashes in totals.collect()}


def _save(spark: SparkSession, seen: dict[dt.date, tuple[int, str]], path: str) -> None:
    rows = [(day, *summary) for day, summary in seen.items()]
    write_table(spark.createDataFrame(rows, "day date, rows long, hashes string").coalesce(1), path)


def update_glucose_tables(spark: SparkSession, root: str, gate: bool = True) -> list[dt.date]:
    """Update staging, reading facts, daily metrics and marts under `root` for all open days, and return these.

    The results of each table's checks are stored under `quality/`, by run. They cover the days that were written
    and the latest one. With `gate`, a failed check raises before anything downstream of its table is written;
    the days then stay open for the next run. Without open days, nothing is read but the raw table's row ids.
    """
    stg_t, fct_t = f"{root}/bronze/stg_glucose_entries", f"{root}/silver/fct_glucose_readings"
    daily_t, marts, seen_t = f"{root}/gold/fct_daily_glucose_metrics", f"{root}/marts", f"{root}/state/seen_reading_days"
    loaded, seen_before, staged = (try_read_table(spark, t) for t in (f"{root}/raw/glucose_entries", seen_t, stg_t))
    if loaded is None:
        return []
    raw = summaries(loaded)
    seen = {} if seen_before is None else {day: (rows, hashes) for day, rows, hashes in seen_before.collect()}
    stored = [] if staged is None else [row[0] for row in staged.select("reading_date").distinct().collect()]
    open_days = sorted(day for day in {*raw, *seen, *stored} if day not in seen or seen[day] != raw.get(day))
    if not open_days:
        return []
    if seen:  # open until this run has finished, even if a later load brings back the old rows
        _save(spark, {day: summary for day, summary in seen.items() if day not in open_days}, seen_t)
    folder = f"{root}/quality/{new_run_id()}"

    def check(rows: DataFrame, name: str, checks: Sequence[q.Check]) -> None:
        results = jq.record_results(spark, rows, q.run_suite(rows, name, checks, now=F.lit(jq.NOW)), checks, f"{folder}/{name}")
        if gate:
            q.enforce_gate(results, name)

    new = g.stg_glucose_entries(loaded.where(F.col("_partition_date").isin(open_days)))
    overwrite_partitions(spark, new.withColumn("reading_date", utc_date("reading_timestamp")), stg_t, "reading_date", open_days, clustered=True)
    written = _update_facts(spark, read_table(spark, stg_t), fct_t, open_days)
    fct = read_table(spark, fct_t)
    checked = F.col("reading_date").isin([*written, max(raw, default=written[-1])])
    check(fct.where(checked), "fct_glucose_readings", jq.READINGS_SUITE)

    months = sorted({day.replace(day=1) for day in open_days})
    is_open = F.col("reading_date").isin(open_days)
    daily = by_month(g.fct_daily_glucose_metrics(fct.where(is_open)), "reading_date")
    old = try_read_table(spark, daily_t)
    if old is not None:
        daily = daily.unionByName(old.where(F.col("_month").isin(months) & ~is_open))
    overwrite_partitions(spark, daily, daily_t, "_month", months)
    daily = read_table(spark, daily_t).drop("_month")
    check(daily.where(checked), "fct_daily_glucose_metrics", jq.DAILY_SUITE)

    readings = g.mrt_glucose_readings(fct.where(F.col("reading_date").isin(written)))
    overwrite_partitions(spark, readings, f"{marts}/mrt_glucose_readings", "reading_date", written, clustered=True)
    readings = read_table(spark, f"{marts}/mrt_glucose_readings")
    write_table(g.mrt_glucose_overview(daily, REPORT_ANCHOR), f"{marts}/mrt_glucose_overview")
    write_table(g.mrt_glucose_hourly_patterns(readings, REPORT_ANCHOR), f"{marts}/mrt_glucose_hourly_patterns")
    check(readings.where(checked), "mrt_glucose_readings", jq.MART_READINGS_SUITE)
    check(read_table(spark, f"{marts}/mrt_glucose_overview"), "mrt_glucose_overview", jq.MART_OVERVIEW_SUITE)
    check(read_table(spark, f"{marts}/mrt_glucose_hourly_patterns"), "mrt_glucose_hourly_patterns", jq.MART_HOURLY_SUITE)
    _save(spark, raw, seen_t)
    return open_days


def _update_facts(spark: SparkSession, staged: DataFrame, fct_t: str, open_days: list[dt.date]) -> list[dt.date]:
    """Compute the facts of the open days again, and of each device's next day after one; returns the written days."""
    stored = try_read_table(spark, fct_t)
    if stored is None:
        write_table(g.fct_glucose_readings(staged), fct_t, ["reading_date"])
        return open_days
    with Scratch(spark, "glucose-facts") as scratch:
        affected = scratch.stage(_affected_days(places_of(staged), open_days))
        before = affected.where("previous is not null").select("series", F.col("previous").alias("day"))
        needed = affected.select("series", "day").union(before).distinct()
        # Calendar days: small, bounded sets.
        written = sorted({*open_days, *[row[0] for row in affected.select("day").distinct().collect()]})
        read = [row[0] for row in needed.select("day").distinct().collect()]
        fresh = readings_at(g.fct_glucose_readings(readings_at(staged.where(F.col("reading_date").isin(read)), needed)), affected)
        later = stored.where(F.col("reading_date").isin([day for day in written if day not in set(open_days)]))
        kept = with_place(later).join(affected, ["series", "day"], "left_anti").select(*fresh.columns)
        overwrite_partitions(spark, kept.unionByName(fresh), fct_t, "reading_date", written)
    return written


def _affected_days(filled: DataFrame, open_days: list[dt.date]) -> DataFrame:
    """Return (series, day, previous) for each device's open days and its first day with readings after one.

    `previous` is the device's last day with readings before. The window is over its days, not its readings.
    """
    day, previous = F.col("day"), F.col("previous")
    days = filled.withColumn("previous", F.lag("day").over(Window.partitionBy("series").orderBy("day")))
    last_open = F.array_max(F.filter(F.array(*map(F.lit, open_days)), lambda d: d < day))
    follows = last_open.isNotNull() & (previous.isNull() | (last_open >= previous))
    return days.where(day.isin(open_days) | follows)
