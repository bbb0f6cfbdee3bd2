"""Glucose jobs: each takes (spark, base) where `base` is the folder of landed tables.

Model jobs derive the loaded readings from the landed polls with Spark (latest version per id,
validated) and build the requested layer on top; the load job writes the raw table itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.jobs.loading import LoadResult, load_latest_wins, new_run_id
from lakeworks.plans import glucose as g
from lakeworks.session import use_utc, work_dir
from lakeworks.sources.landed import read_landed
from lakeworks.sources.tables import read_table

# Reporting date of the glucose marts and the instant freshness is measured at.
REPORT_ANCHOR = dt.date(2025, 3, 31)
REPORT_NOW = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)

RAW_CONTENT = ["_id", "sgv", "date", "date_string_text", "trend", "direction", "device", "type", "utc_offset", "sys_time"]


def _raw(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_landed(spark, base, "glucose_entries")


def loaded_readings(spark: SparkSession, base: str) -> DataFrame:
    """The rows the reading load keeps, derived from every landed poll."""
    return g.load_readings(_raw(spark, base))


def _fct(spark: SparkSession, base: str) -> DataFrame:
    return g.fct_glucose_readings(g.stg_glucose_entries(loaded_readings(spark, base)))


def _daily(spark: SparkSession, base: str) -> DataFrame:
    return g.fct_daily_glucose_metrics(g.readings_by_day(g.stg_glucose_entries(loaded_readings(spark, base))))


def _overview(spark: SparkSession, base: str) -> DataFrame:
    return g.mrt_glucose_overview(_daily(spark, base), REPORT_ANCHOR)


# ---------------------------------------------------------------- loading


def load_reading_batch(
    spark: SparkSession, raw_batch: DataFrame, table: str, quarantine: str, run_id: str | None = None
) -> LoadResult:
    """Load landed reading polls into the raw readings table (partitioned by reading day)."""
    conformed = g.conform_readings(raw_batch).withColumn("_partition_date", F.to_date("date_string"))
    return load_latest_wins(
        spark,
        conformed,
        table=table,
        quarantine=quarantine,
        keys=["_id"],
        order=g.LATEST_DELIVERY,
        failures=g.reading_rule_failures,
        partition_col="_partition_date",
        output_columns=g.LOADED_COLUMNS,
        content_columns=RAW_CONTENT,
        run_id=run_id,
    )


def load_glucose_entries(spark: SparkSession, base: str) -> DataFrame:
    """Load every landed poll into a new raw readings table and return its rows."""
    raw = _raw(spark, base)
    root = work_dir(spark, "load_glucose_entries")
    table = f"{root}/raw/glucose_entries"
    load_reading_batch(spark, raw, table, f"{root}/quarantine/glucose_entries", new_run_id())
    return read_table(spark, table).select(*g.LOADED_COLUMNS)


def reading_quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    return g.quarantine_summary(_raw(spark, base))


def dedup_first_readings(spark: SparkSession, base: str) -> DataFrame:
    return g.first_readings(_raw(spark, base)).select("_id", "sgv", "date", "direction", "_load_id", "_ingested_at")


def extract_reading_day(spark: SparkSession, base: str, day: dt.date = dt.date(2025, 1, 15)) -> DataFrame:
    return g.extract_reading_day(_raw(spark, base), day).select("_id", "sgv", "date", "dateString", "_load_id")


# ---------------------------------------------------------------- models


def stg_glucose_entries(spark: SparkSession, base: str) -> DataFrame:
    return g.stg_glucose_entries(loaded_readings(spark, base))


def fct_glucose_readings(spark: SparkSession, base: str) -> DataFrame:
    return _fct(spark, base)


def fct_daily_glucose_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _daily(spark, base)


def mrt_glucose_readings(spark: SparkSession, base: str) -> DataFrame:
    return g.mrt_glucose_readings(_fct(spark, base))


def mrt_glucose_overview(spark: SparkSession, base: str) -> DataFrame:
    return _overview(spark, base)


def _calendar(spark: SparkSession, base: str) -> DataFrame:
    return g.readings_calendar(g.stg_glucose_entries(loaded_readings(spark, base)))


def mrt_glucose_hourly_patterns(spark: SparkSession, base: str) -> DataFrame:
    return g.mrt_glucose_hourly_patterns(_calendar(spark, base), REPORT_ANCHOR)


def glucose_hourly_percentiles_exact(spark: SparkSession, base: str) -> DataFrame:
    return g.glucose_hourly_percentiles_exact(_calendar(spark, base), REPORT_ANCHOR)


def ambulatory_glucose_profile(spark: SparkSession, base: str) -> DataFrame:
    return g.ambulatory_glucose_profile(_calendar(spark, base), REPORT_ANCHOR)


def device_daily_glucose_metrics(spark: SparkSession, base: str) -> DataFrame:
    return g.device_daily_glucose_metrics(g.readings_by_day(g.stg_glucose_entries(loaded_readings(spark, base))))


def device_reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    facts = g.reading_facts_with_previous(g.stg_glucose_entries(loaded_readings(spark, base)))
    return g.device_reading_gaps(facts)


def device_outage_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sensor outages per device and reading day."""
    return g.device_outages_by_day(_fct(spark, base))


def glucose_excursion_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Low and high glucose episodes of each device."""
    return g.excursion_episodes(_fct(spark, base))


def check_reading_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    return g.reading_rule_violations(_fct(spark, base))


def alert_sustained_variability(spark: SparkSession, base: str) -> DataFrame:
    return g.sustained_variability(_daily(spark, base))


# ---------------------------------------------------------------- analyst and dashboard reads


def analyst_row_count(spark: SparkSession, base: str) -> DataFrame:
    return g.analyst_row_count(loaded_readings(spark, base))


def analyst_date_range(spark: SparkSession, base: str) -> DataFrame:
    return g.analyst_date_range(loaded_readings(spark, base))


def analyst_latest_readings(spark: SparkSession, base: str) -> DataFrame:
    return g.analyst_latest_readings(loaded_readings(spark, base))


def analyst_last_week(spark: SparkSession, base: str) -> DataFrame:
    return g.analyst_last_week(loaded_readings(spark, base))


def analyst_last_day(spark: SparkSession, base: str) -> DataFrame:
    return g.analyst_last_day(loaded_readings(spark, base), REPORT_NOW)


def dashboard_recent_overview(spark: SparkSession, base: str) -> DataFrame:
    return g.dashboard_recent_overview(_overview(spark, base))


def dashboard_in_range_days(spark: SparkSession, base: str) -> DataFrame:
    return g.dashboard_in_range_days(_overview(spark, base))
