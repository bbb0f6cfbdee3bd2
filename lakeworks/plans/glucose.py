"""Glucose models: raw reading load, staging, reading facts, daily metrics, marts and reads.

Every function maps DataFrames to a DataFrame; reading and writing live in `lakeworks.jobs`.
The chain is load -> stg_glucose_entries -> fct_glucose_readings -> fct_daily_glucose_metrics
-> mrt_glucose_overview, with mrt_glucose_readings and the hourly patterns beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.calendar import (
    day_name,
    iso_week,
    iso_weekday,
    millis_to_timestamp,
    parse_iso8601,
    timestamp_literal,
    utc_date,
    whole_minutes_between,
)
from lakeworks.functions.categorize import bucket_thresholds, flag
from lakeworks.functions.numeric import ratio_half_up, round_half_up, tenths
from lakeworks.operators.dedup import first_per_key, latest_per_key
from lakeworks.operators.quality import rule_violations
from lakeworks.operators.series import latest_mark_in_series, previous_in_series

# Allowed values of the raw `direction` field (exact, case-sensitive).
DIRECTIONS = ["Flat", "FortyFiveUp", "FortyFiveDown", "SingleUp", "SingleDown", "DoubleUp", "DoubleDown", "NONE"]

# Arrival order of deliveries: load time, load id, then sgv and date within one load. The other
# fields only make the choice between otherwise tied rows repeatable.
LATEST_DELIVERY = [
    "_ingested_at", "_load_id", "sgv", "date",
    "date_string_text", "direction", "device", "type", "trend", "utc_offset", "sys_time",
]
RAW_DELIVERY = [
    "_ingested_at", "_load_id", "sgv", "date",
    "dateString", "direction", "device", "type", "trend", "utcOffset", "sysTime",
]

LOADED_COLUMNS = [
    "_id", "sgv", "date", "date_string", "trend", "direction", "device", "type",
    "utc_offset", "sys_time", "_load_id", "_ingested_at", "_partition_date",
]

# Raw reading rules: (rule name, failing condition) on conformed columns.
RAW_SGV_RANGE = (1, 1000)
PLAUSIBLE_GLUCOSE = (20, 600)
IN_RANGE = (70, 180)


def conform_readings(raw: DataFrame) -> DataFrame:
    """Raw JSON names to snake_case; dateString parsed to a UTC timestamp, its text kept."""
    return with_parsed_time(rename_readings(raw))


def rename_readings(raw: DataFrame) -> DataFrame:
    """Raw JSON names to snake_case, keeping the reading time as text (parsed later)."""
    return raw.select(
        "_id",
        "sgv",
        "date",
        "trend",
        "direction",
        "device",
        "type",
        F.col("utcOffset").alias("utc_offset"),
        F.col("sysTime").alias("sys_time"),
        "_load_id",
        "_ingested_at",
        F.col("dateString").alias("date_string_text"),
    )


def with_parsed_time(renamed: DataFrame) -> DataFrame:
    """Add `date_string`: the reading time text parsed as ISO-8601 and converted to UTC."""
    return renamed.select(
        "_id", "sgv", "date", parse_iso8601("date_string_text").alias("date_string"), "trend",
        "direction", "device", "type", "utc_offset", "sys_time", "_load_id", "_ingested_at",
        "date_string_text",
    )


def reading_rule_failures() -> Column:
    """Array of the raw rules a conformed reading breaks (empty when it passes)."""
    lo, hi = RAW_SGV_RANGE
    sgv, date_string = F.col("sgv"), F.col("date_string")
    rules = [
        ("sgv_not_null", sgv.isNull()),
        ("sgv_range", sgv.isNotNull() & ~sgv.between(lo, hi)),
        ("date_not_null", F.col("date").isNull()),
        ("date_string_parses", date_string.isNull()),
        ("direction_accepted", F.col("direction").isNotNull() & ~F.col("direction").isin(DIRECTIONS)),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )


def latest_readings(conformed: DataFrame) -> DataFrame:
    """The latest delivered row per reading id (one aggregation, combined map-side)."""
    return latest_per_key(conformed, ["_id"], LATEST_DELIVERY)


def checked_readings(latest: DataFrame) -> DataFrame:
    """Latest rows with `_failed_rules` and `_partition_date` (UTC day of the reading time)."""
    return latest.withColumns(
        {"_failed_rules": reading_rule_failures(), "_partition_date": utc_date("date_string")}
    )


def passed_readings(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("_failed_rules") == 0).select(*LOADED_COLUMNS)


def quarantined_readings(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("_failed_rules") > 0)


def load_readings(raw: DataFrame) -> DataFrame:
    """Rows the reading load stores for a set of landed loads: latest per id, valid only.

    The arrival order uses the time as text, so parsing waits until one row per id is left.
    """
    return passed_readings(checked_readings(with_parsed_time(latest_readings(rename_readings(raw)))))


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Reading ids the load quarantines, per failing rule and day of the delivering load."""
    checked = checked_readings(with_parsed_time(latest_readings(rename_readings(raw))))
    failing = quarantined_readings(checked).select(
        F.explode("_failed_rules").alias("rule"), F.to_date("_ingested_at").alias("load_date")
    )
    return failing.groupBy("rule", "load_date").agg(F.count(F.lit(1)).alias("quarantined_ids"))


def first_readings(raw: DataFrame) -> DataFrame:
    """The first delivered row per reading id in arrival order."""
    return first_per_key(raw, ["_id"], RAW_DELIVERY)


def extract_reading_day(raw: DataFrame, day: dt.date) -> DataFrame:
    """Landed rows whose epoch-ms time lies in [day, day + 1) UTC, half-open and uncapped."""
    start = int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp() * 1000)
    return raw.where((F.col("date") >= start) & (F.col("date") < start + 86_400_000))


# ---------------------------------------------------------------- staging and reading facts


def stg_glucose_entries(loaded: DataFrame) -> DataFrame:
    """Plausible readings (20-600 mg/dL) with a reading timestamp; text values unchanged."""
    lo, hi = PLAUSIBLE_GLUCOSE
    return loaded.where(F.col("sgv").between(lo, hi)).select(
        F.col("_id").alias("entry_id"),
        F.col("sgv").alias("glucose_mg_dl"),
        F.col("date_string").alias("timestamp_iso"),
        "direction",
        "trend",
        "device",
        F.col("type").alias("reading_type"),
        F.col("utc_offset").alias("utc_offset_minutes"),
        F.coalesce(F.col("date_string"), millis_to_timestamp("date")).alias("reading_timestamp"),
        "sys_time",
        F.col("sys_time").alias("_ingested_at"),
        "_load_id",
    )


def glucose_category(g: Column) -> Column:
    return bucket_thresholds(
        g,
        [(g < 70, "hypoglycemia"), (g <= 180, "in_range"), (g <= 250, "hyperglycemia_mild")],
        "hyperglycemia_severe",
    )


FCT_READING_COLUMNS = [
    "entry_id", "glucose_mg_dl", "reading_timestamp", "timestamp_iso", "direction", "trend",
    "device", "reading_date", "hour_of_day", "day_of_week", "day_name", "glucose_category",
    "is_in_range", "glucose_change_mg_dl", "minutes_since_last_reading",
]


def reading_facts_with_previous(stg: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Reading facts plus `previous_reading_timestamp` of the same device.

    The previous reading is found per device by time then entry id, across midnight, with the
    bucketed lag of `previous_in_series` so a busy device does not serialise on one task.
    """
    ts = F.col("reading_timestamp")
    base = stg.select(
        "entry_id", "glucose_mg_dl", "reading_timestamp", "timestamp_iso", "direction", "trend", "device"
    )
    with_prev = previous_in_series(
        base,
        series=["device"],
        order=["reading_timestamp", "entry_id"],
        values=["glucose_mg_dl", "reading_timestamp"],
        time="reading_timestamp",
        bucket_minutes=bucket_minutes,
    )
    g = F.col("glucose_mg_dl")
    return with_prev.select(
        "entry_id",
        "glucose_mg_dl",
        "reading_timestamp",
        "timestamp_iso",
        "direction",
        "trend",
        "device",
        utc_date(ts).alias("reading_date"),
        F.hour(ts).cast("int").alias("hour_of_day"),
        iso_weekday(ts).alias("day_of_week"),
        day_name(ts).alias("day_name"),
        glucose_category(g).alias("glucose_category"),
        flag(g.between(*IN_RANGE)).alias("is_in_range"),
        (g - F.col("prev_glucose_mg_dl")).alias("glucose_change_mg_dl"),
        whole_minutes_between("prev_reading_timestamp", "reading_timestamp").alias(
            "minutes_since_last_reading"
        ),
        F.col("prev_reading_timestamp").alias("previous_reading_timestamp"),
    )


def fct_glucose_readings(stg: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Calendar parts, category, and change and gap against the device's previous reading."""
    return reading_facts_with_previous(stg, bucket_minutes).select(*FCT_READING_COLUMNS)


def mrt_glucose_readings(fct: DataFrame) -> DataFrame:
    """Serving copy of the reading facts without the text time and the gap column."""
    return fct.select(
        "entry_id", "glucose_mg_dl", "reading_timestamp", "reading_date", "hour_of_day",
        "day_of_week", "day_name", "glucose_category", "is_in_range", "glucose_change_mg_dl",
        "direction", "trend", "device",
    ).select(
        "entry_id", "glucose_mg_dl", "reading_timestamp", "direction", "trend", "device",
        "reading_date", "hour_of_day", "day_of_week", "day_name", "glucose_category",
        "is_in_range", "glucose_change_mg_dl",
    )


# ---------------------------------------------------------------- daily metrics


def _glucose_stats(keys: list[str]) -> list[Column]:
    g = F.col("glucose_mg_dl")
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(g.cast("decimal(38,0)")).alias("_sum"),
        F.min(g).alias("min_glucose_mg_dl"),
        F.max(g).alias("max_glucose_mg_dl"),
        F.stddev_samp(g).alias("_sd"),
        F.count_if(g.between(*IN_RANGE)).alias("_in"),
        F.count_if(g < IN_RANGE[0]).alias("_below"),
        F.count_if(g > IN_RANGE[1]).alias("_above"),
    ]


def _glucose_values() -> dict[str, Column]:
    n, s = F.col("_n"), F.col("_sum")
    return {
        "reading_count": n,
        "avg_glucose_mg_dl": ratio_half_up(s, n, 1),
        "stddev_glucose_mg_dl": round_half_up("_sd", 1),
        "time_in_range_pct": ratio_half_up(F.col("_in") * 100, n, 1),
        "time_below_range_pct": ratio_half_up(F.col("_below") * 100, n, 1),
        "time_above_range_pct": ratio_half_up(F.col("_above") * 100, n, 1),
        # 3.31 + 0.02392 * mean, from the unrounded mean: (331000 n + 2392 s) / (100000 n).
        "estimated_a1c_pct": ratio_half_up(n * 331000 + s * 2392, n * 100000, 2),
    }


def readings_by_day(stg: DataFrame) -> DataFrame:
    """Staged readings with their UTC reading date: all that daily metrics need.

    Daily metrics equal those computed from the reading facts, without the device window.
    """
    return stg.select("glucose_mg_dl", "device", utc_date("reading_timestamp").alias("reading_date"))


def readings_calendar(stg: DataFrame) -> DataFrame:
    """Staged readings with the reading facts' calendar parts and no previous-reading columns.

    Hour-by-weekday patterns need only these; skipping the device lag saves its shuffle.
    """
    ts = F.col("reading_timestamp")
    return stg.select(
        "glucose_mg_dl",
        "reading_timestamp",
        utc_date(ts).alias("reading_date"),
        F.hour(ts).cast("int").alias("hour_of_day"),
        iso_weekday(ts).alias("day_of_week"),
        day_name(ts).alias("day_name"),
    )


def fct_daily_glucose_metrics(readings: DataFrame) -> DataFrame:
    """Daily statistics across all devices; shares are of readings, not of time.

    `readings` needs reading_date and glucose_mg_dl (reading facts or `readings_by_day`).
    """
    daily = readings.groupBy("reading_date").agg(*_glucose_stats(["reading_date"]))
    v = _glucose_values()
    d = F.col("reading_date")
    return daily.select(
        "reading_date",
        day_name(d).alias("day_name"),
        iso_weekday(d).alias("day_of_week"),
        iso_week(d).alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        v["reading_count"].alias("reading_count"),
        v["avg_glucose_mg_dl"].alias("avg_glucose_mg_dl"),
        "min_glucose_mg_dl",
        "max_glucose_mg_dl",
        v["stddev_glucose_mg_dl"].alias("stddev_glucose_mg_dl"),
        v["time_in_range_pct"].alias("time_in_range_pct"),
        v["time_below_range_pct"].alias("time_below_range_pct"),
        v["time_above_range_pct"].alias("time_above_range_pct"),
        v["estimated_a1c_pct"].alias("estimated_a1c_pct"),
    )


def device_daily_glucose_metrics(fct: DataFrame) -> DataFrame:
    """The daily metrics split by uploader; a NULL device is its own group."""
    daily = fct.groupBy("device", "reading_date").agg(*_glucose_stats(["device", "reading_date"]))
    v = _glucose_values()
    return daily.select(
        "device",
        "reading_date",
        *[
            v[c].alias(c)
            for c in [
                "reading_count", "avg_glucose_mg_dl", "stddev_glucose_mg_dl", "time_in_range_pct",
                "time_below_range_pct", "time_above_range_pct", "estimated_a1c_pct",
            ]
        ],
    )


def coefficient_of_variation(sd: Column, avg: Column) -> Column:
    """100 * sd / avg from values rounded to one place, rounded to one place; NULL if avg <= 0."""
    return F.when((avg > 0) & sd.isNotNull(), ratio_half_up(tenths(sd) * 100, tenths(avg), 1))


def mrt_glucose_overview(daily: DataFrame, anchor: dt.date, days: int = 90) -> DataFrame:
    """Lookback [anchor - days, anchor], filtered before the windows (at most days + 1 rows)."""
    start = anchor - dt.timedelta(days=days)
    d = daily.where(F.col("reading_date").between(F.lit(start), F.lit(anchor)))
    w = Window.orderBy("reading_date")
    avg10 = tenths(F.col("avg_glucose_mg_dl"))
    return d.select(
        "reading_date", "day_name", "week_of_year", "month", "year", "reading_count",
        "avg_glucose_mg_dl", "min_glucose_mg_dl", "max_glucose_mg_dl", "stddev_glucose_mg_dl",
        "time_in_range_pct", "time_below_range_pct", "time_above_range_pct", "estimated_a1c_pct",
        F.avg("estimated_a1c_pct").over(w.rowsBetween(-6, 0)).alias("estimated_a1c_7d_avg"),
        ((avg10 - F.lag(avg10).over(w)).cast("double") / 10.0).alias("glucose_change_from_prev_day"),
        coefficient_of_variation(F.col("stddev_glucose_mg_dl"), F.col("avg_glucose_mg_dl")).alias(
            "coefficient_of_variation"
        ),
    )


# ---------------------------------------------------------------- hourly patterns


def _last_days(readings: DataFrame, anchor: dt.date, days: int) -> DataFrame:
    start = dt.datetime.combine(anchor - dt.timedelta(days=days), dt.time())
    end = dt.datetime.combine(anchor + dt.timedelta(days=1), dt.time())
    ts = F.col("reading_timestamp")
    return readings.where((ts >= timestamp_literal(start.isoformat())) & (ts < timestamp_literal(end.isoformat())))


def mrt_glucose_hourly_patterns(readings: DataFrame, anchor: dt.date, days: int = 30) -> DataFrame:
    """Hour-of-day by weekday distribution over [anchor - days, anchor + 1 day).

    Quartiles use Spark's approximate percentile sketch (relative rank error 1/10000).
    """
    g = F.col("glucose_mg_dl")
    agg = _last_days(readings, anchor, days).groupBy("hour_of_day", "day_of_week", "day_name").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.sum(g.cast("decimal(38,0)")).alias("_sum"),
        F.stddev_samp(g).alias("_sd"),
        F.count_if(g.between(*IN_RANGE)).alias("_in"),
        F.percentile_approx(g, [0.25, 0.5, 0.75], 10000).alias("_q"),
    )
    n = F.col("reading_count")
    return agg.select(
        "hour_of_day",
        "day_of_week",
        "day_name",
        "reading_count",
        ratio_half_up("_sum", n, 1).alias("avg_glucose_mg_dl"),
        round_half_up(F.col("_q")[1].cast("double"), 1).alias("median_glucose_mg_dl"),
        round_half_up(F.col("_q")[0].cast("double"), 1).alias("p25_glucose_mg_dl"),
        round_half_up(F.col("_q")[2].cast("double"), 1).alias("p75_glucose_mg_dl"),
        ratio_half_up(F.col("_in") * 100, n, 1).alias("time_in_range_pct"),
        round_half_up("_sd", 1).alias("stddev_glucose_mg_dl"),
    ).orderBy("day_of_week", "hour_of_day")


def _histogram_quantiles(readings: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Exact discrete quantiles (value at rank ceil(p * n)) per group, from a value histogram.

    Glucose values are integers in 20..600, so each group is summarised as at most 581 counts
    (combined map-side) and ranks are found on that small table. No group is ever sorted or
    collected as a whole.
    """
    hist = readings.groupBy(*keys, "glucose_mg_dl").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys)
    cum = hist.withColumns(
        {
            "_cum": F.sum("_c").over(w.orderBy("glucose_mg_dl").rowsBetween(Window.unboundedPreceding, 0)),
            "_n": F.sum("_c").over(w),
        }
    )

    def at(p: float) -> Column:
        return F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(p)), F.col("glucose_mg_dl")))

    return cum.groupBy(*keys).agg(
        F.first("_n").alias("reading_count"), *[at(p).alias(name) for name, p in quantiles.items()]
    )


def glucose_hourly_percentiles_exact(readings: DataFrame, anchor: dt.date, days: int = 30) -> DataFrame:
    """Exact discrete quartiles per hour of day and weekday over [anchor - days, anchor + 1 day)."""
    return _histogram_quantiles(
        _last_days(readings, anchor, days),
        ["hour_of_day", "day_of_week"],
        {"p25_glucose_mg_dl": 0.25, "median_glucose_mg_dl": 0.5, "p75_glucose_mg_dl": 0.75},
    )


def ambulatory_glucose_profile(readings: DataFrame, anchor: dt.date, days: int = 14) -> DataFrame:
    """Exact 5th, 25th, 50th, 75th and 95th glucose percentiles per hour of day.

    The standard sensor report over the last `days` days, [anchor - days, anchor + 1 day); all
    weekdays together.
    """
    return _histogram_quantiles(
        _last_days(readings, anchor, days),
        ["hour_of_day"],
        {"p05_glucose_mg_dl": 0.05, "p25_glucose_mg_dl": 0.25, "median_glucose_mg_dl": 0.5,
         "p75_glucose_mg_dl": 0.75, "p95_glucose_mg_dl": 0.95},
    )


# ---------------------------------------------------------------- reads and reports


def analyst_row_count(loaded: DataFrame) -> DataFrame:
    return loaded.agg(F.count(F.lit(1)).alias("total_rows"))


def analyst_date_range(loaded: DataFrame) -> DataFrame:
    return loaded.agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct(utc_date(millis_to_timestamp("date"))).alias("distinct_days"),
    )


def analyst_latest_readings(loaded: DataFrame, k: int = 10) -> DataFrame:
    """Top-k newest readings (a top-k report: the limit is the feature)."""
    return loaded.orderBy(F.col("date").desc(), F.col("_id").desc()).limit(k).select(
        "_id", "date_string", "sgv", "direction", "device"
    )


def analyst_last_week(loaded: DataFrame, days: int = 7) -> DataFrame:
    """Daily stats for the newest `days` days within 604,800,000 ms of the newest reading."""
    newest = loaded.agg(F.max("date")).scalar()  # scalar subquery, evaluated once
    recent = loaded.where(F.col("sgv").isNotNull() & (F.col("date") >= newest - 604_800_000))
    g = F.col("sgv")
    return (
        recent.groupBy(utc_date(millis_to_timestamp("date")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            ratio_half_up(F.sum(g.cast("decimal(38,0)")), F.count(F.lit(1)), 1).alias("avg_glucose"),
            F.min(g).alias("min_glucose"),
            F.max(g).alias("max_glucose"),
        )
        .orderBy(F.col("day").desc())
        .limit(days)
    )


def analyst_last_day(loaded: DataFrame, now: dt.datetime) -> DataFrame:
    """Readings at or after now - 24 h (later rows kept too)."""
    now_ms = int(now.replace(tzinfo=now.tzinfo or dt.timezone.utc).timestamp() * 1000)
    return loaded.where(F.col("date") >= now_ms - 86_400_000).select("_id", "date", "sgv", "direction", "device")


def dashboard_recent_overview(overview: DataFrame, days: int = 30) -> DataFrame:
    return overview.orderBy(F.col("reading_date").desc()).limit(days).select(
        "reading_date", "reading_count", "avg_glucose_mg_dl", "time_in_range_pct", "estimated_a1c_pct",
        "coefficient_of_variation",
    )


def dashboard_in_range_days(overview: DataFrame, threshold: float = 70.0) -> DataFrame:
    return overview.where(F.col("time_in_range_pct") >= threshold).select(
        "reading_date", "time_in_range_pct", "avg_glucose_mg_dl"
    ).orderBy(F.col("reading_date").desc())


def device_reading_gaps(facts: DataFrame, minutes: int = 15) -> DataFrame:
    """Readings more than `minutes` after the device's previous one: the outage windows.

    Takes `reading_facts_with_previous`, which carries the previous reading's exact time.
    """
    return facts.where(F.col("minutes_since_last_reading") > minutes).select(
        "entry_id",
        "device",
        F.col("previous_reading_timestamp").alias("gap_start"),
        F.col("reading_timestamp").alias("gap_end"),
        F.col("minutes_since_last_reading").alias("gap_minutes"),
    )


def device_outages_by_day(fct: DataFrame, minutes: int = 15) -> DataFrame:
    """Gaps of more than `minutes` before each device's readings of a day, and their total minutes.

    A gap counts in full on the day of the reading that ends it. Days without gaps have zeros.
    """
    gap = F.when(F.col("minutes_since_last_reading") > minutes, F.col("minutes_since_last_reading"))
    return fct.groupBy("device", "reading_date").agg(
        F.count(gap).alias("gap_count"), F.coalesce(F.sum(gap), F.lit(0)).cast("long").alias("gap_minutes")
    )


def reading_rule_violations(fct: DataFrame, jump: int = 100, within_minutes: int = 5) -> DataFrame:
    """Readings that jump more than `jump` mg/dL within `within_minutes` of the previous one."""
    c, m = F.col("glucose_change_mg_dl"), F.col("minutes_since_last_reading")
    return rule_violations(
        fct,
        c.isNotNull() & m.isNotNull() & (F.abs(c) > jump) & (m <= within_minutes),
        ["entry_id", "device", "glucose_change_mg_dl", "minutes_since_last_reading"],
    )


def sustained_variability(daily: DataFrame, above: float = 40.0, min_days: int = 7) -> DataFrame:
    """Runs of at least `min_days` consecutive days whose coefficient of variation exceeds `above`.

    cv comes from the rounded daily values; a missing day or a NULL cv ends a run.
    """
    avg, sd = F.col("avg_glucose_mg_dl"), F.col("stddev_glucose_mg_dl")
    cv = F.when((avg > 0) & sd.isNotNull(), sd * 100.0 / avg)
    high = daily.select("reading_date", cv.alias("cv")).where(F.col("cv") > above)
    w = Window.orderBy("reading_date")
    runs = high.withColumn("_run", F.date_sub("reading_date", F.row_number().over(w).cast("int")))
    return (
        runs.groupBy("_run")
        .agg(
            F.min("reading_date").alias("run_start"),
            F.max("reading_date").alias("run_end"),
            F.count(F.lit(1)).alias("days"),
            F.max("cv").alias("max_cv"),
        )
        .where(F.col("days") >= min_days)
        .drop("_run")
    )


EXCURSION_MINUTES = 15


def excursion_episodes(fct: DataFrame) -> DataFrame:
    """Runs of low (< 70 mg/dL) or high (> 180) readings of a device that last at least 15 minutes.

    A gap of more than 15 minutes or a reading of another kind ends a run; midnight does not. Readings in range only end
    runs, and each fact names the change and gap to the reading before it, so they are dropped before the shuffle.
    """
    glucose = F.col("glucose_mg_dl")

    def kind_of(value: Column) -> Column:
        return F.when(value < IN_RANGE[0], "low").when(value > IN_RANGE[1], "high")

    before = kind_of(glucose - F.col("glucose_change_mg_dl"))
    follows = before.eqNullSafe(kind_of(glucose)) & (F.col("minutes_since_last_reading") <= EXCURSION_MINUTES)
    outside = fct.select(
        "device", "reading_timestamp", "entry_id", "glucose_mg_dl", kind_of(glucose).alias("kind"), (~F.coalesce(follows, F.lit(False))).alias("starts")
    ).where("kind is not null")
    runs = latest_mark_in_series(outside, ["device"], ["reading_timestamp", "entry_id"], "starts", "reading_timestamp", "run")
    episodes = runs.groupBy("device", "run", "kind").agg(
        F.max("reading_timestamp").alias("episode_end"),
        F.count(F.lit(1)).alias("reading_count"),
        F.min("glucose_mg_dl").alias("_least"),
        F.max("glucose_mg_dl").alias("_greatest"),
    )
    start = F.col("run.reading_timestamp")
    return episodes.select(
        "device",
        start.alias("episode_start"),
        "episode_end",
        "kind",
        whole_minutes_between(start, "episode_end").alias("duration_minutes"),
        "reading_count",
        F.when(F.col("kind") == "low", F.col("_least")).otherwise(F.col("_greatest")).alias("extreme_glucose_mg_dl"),
    ).where(F.col("duration_minutes") >= EXCURSION_MINUTES)
