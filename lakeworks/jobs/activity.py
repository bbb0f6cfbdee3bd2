"""Developer-activity jobs over the landed event polls; each takes (spark, base)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.jobs.loading import append_all, append_new_content, new_run_id
from lakeworks.operators.loading import sync_columns
from lakeworks.plans import activity as a
from lakeworks.session import use_utc, work_dir
from lakeworks.sources.landed import read_landed
from lakeworks.sources.tables import Scratch, merge_into_table, read_table, write_table

# Reporting date of the activity marts.
REPORT_ANCHOR = dt.date(2025, 3, 31)


def _raw(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_landed(spark, base, "user_events")


def events(spark: SparkSession, base: str) -> DataFrame:
    """Loaded events: one row per distinct content, first delivery's lineage."""
    return a.loaded_events(_raw(spark, base))


def _stg(spark, base):
    return a.stg_activity_events(a.loaded_events(_raw(spark, base), a.MODEL_COLUMNS))


def _fct(spark, base):
    return a.fct_activity_events(_stg(spark, base))


def _daily(spark, base):
    return a.fct_daily_activity_metrics(_fct(spark, base))


# ---------------------------------------------------------------- loading


def load_event_batch(spark: SparkSession, raw_batch: DataFrame, table: str, run_id: str | None = None) -> int:
    """Append a landed event batch, skipping content already stored or earlier in the batch."""
    return append_new_content(
        spark,
        a.flatten_events(raw_batch),
        table=table,
        content_columns=a.FLAT_EVENT_CONTENT,
        order=a.LOAD_ORDER,
        partition_col="_partition_date",
        run_id=run_id,
    )


def load_user_events(spark: SparkSession, base: str) -> DataFrame:
    """Append every landed poll, in load order, to a new raw events table and return it."""
    raw = _raw(spark, base)
    table = f"{work_dir(spark, 'load_user_events')}/raw/user_events"
    load_event_batch(spark, raw, table, new_run_id())
    return read_table(spark, table).select(*a.EVENT_COLUMNS)


def flatten_event_records(spark: SparkSession, base: str) -> DataFrame:
    return a.flatten_events(_raw(spark, base))


def append_all_events(spark: SparkSession, base: str) -> DataFrame:
    """Append every row (repeats included) and report rows inserted per load."""
    flat = a.flatten_events(_raw(spark, base))
    table = f"{work_dir(spark, 'append_all_events')}/raw/user_events"
    append_all(spark, flat, table=table, partition_col="_partition_date")
    return read_table(spark, table).groupBy("_load_id").agg(F.count(F.lit(1)).alias("rows_inserted"))


def evolve_schema_append(spark: SparkSession, base: str, split: dt.date = dt.date(2025, 2, 1)) -> DataFrame:
    """Append a batch carrying `payload` to a stored table that lacks it.

    The stored table holds the flattened rows loaded before `split`, without payload; the batch
    is the rows from `split` on. The stored schema gains the column and older rows read NULL.
    """
    flat = a.flatten_events(_raw(spark, base))
    table = f"{work_dir(spark, 'evolve_schema_append')}/raw/user_events"
    write_table(flat.where(F.col("_partition_date") < split).drop("payload"), table, ["_partition_date"])
    batch = flat.where(F.col("_partition_date") >= split)
    batch.write.mode("append").option("mergeSchema", "true").partitionBy("_partition_date").parquet(table)
    stored = spark.read.option("mergeSchema", "true").parquet(table)
    return stored.select("id", "_load_id", "payload")


def sync_model_columns(spark: SparkSession, base: str, day: dt.date = dt.date(2025, 3, 10)) -> DataFrame:
    """Store event facts under an older model shape, then merge a changed model's output.

    The stored table lacks `week_of_year`, has an extra `legacy_flag` and holds `hour_of_day` as
    text. Before merging the load date `day`, the stored rows are projected onto the model's
    columns (added NULL, removed dropped, retyped cast). Returns the merged table.
    """
    root = work_dir(spark, "sync_model_columns")
    table, synced_table = f"{root}/gold/fct_activity_events", f"{root}/gold/fct_activity_events_synced"
    with Scratch(spark, "sync-columns") as scratch:
        fct = scratch.stage(_fct(spark, base))  # the stored table and every step of the merge read it
        old_shape = (
            fct.where(F.col("_partition_date") < day)
            .drop("week_of_year")
            .withColumn("legacy_flag", F.lit(1))
            .withColumn("hour_of_day", F.col("hour_of_day").cast("string"))
        )
        write_table(old_shape, table, ["_partition_date"])
        model = fct.where(F.col("_partition_date") == day)
        synced = sync_columns(read_table(spark, table), model)
        write_table(synced, synced_table, ["_partition_date"], clustered=True)
        merge_into_table(spark, synced_table, model, ["event_id"], "_partition_date")
    return read_table(spark, synced_table)


# ---------------------------------------------------------------- models


def stg_activity_events(spark, base):
    return _stg(spark, base)


def fct_activity_events(spark, base):
    return _fct(spark, base)


def fct_daily_activity_metrics(spark, base):
    return _daily(spark, base)


def mrt_contribution_patterns(spark, base):
    return a.mrt_contribution_patterns(_fct(spark, base), REPORT_ANCHOR)


def mrt_activity_overview(spark, base):
    return a.mrt_activity_overview(_daily(spark, base), REPORT_ANCHOR)


def activity_streaks_calendar(spark, base):
    return a.activity_streaks_calendar(_daily(spark, base))


def busiest_repository_daily(spark, base):
    return a.busiest_repository_daily(_fct(spark, base))


def check_event_rowcount_parity(spark, base):
    stg = _stg(spark, base)
    return a.event_rowcount_parity(stg, a.fct_activity_events(stg))


def check_daily_activity_consistency(spark, base):
    fct = _fct(spark, base)
    return a.daily_activity_consistency(a.fct_daily_activity_metrics(fct), fct)


def incremental_activity_partition(spark: SparkSession, base: str, day: dt.date = dt.date(2025, 3, 10)) -> DataFrame:
    """Recompute event facts for one load date and merge them by event id into the stored table.

    The stored table stands in for earlier runs: facts of the events loaded before `day`.
    """
    ev = events(spark, base)
    root = work_dir(spark, "incremental_activity_partition")
    table = f"{root}/gold/fct_activity_events"
    with Scratch(spark, "activity-partition") as scratch:
        ev = scratch.stage(ev.select(*a.MODEL_COLUMNS))  # loaded once for the stored table and the day
        before = a.fct_activity_events(a.stg_activity_events(ev.where(F.col("_partition_date") < day)))
        write_table(before, table, ["_partition_date"])
        todays = a.fct_activity_events(a.stg_activity_events(ev.where(F.col("_partition_date") == day)))
        merge_into_table(spark, table, scratch.stage(todays), ["event_id"], "_partition_date")
    return read_table(spark, table).select("event_id", "event_type", "event_date", "event_category", "_partition_date")


def contributor_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Who, or what, is active: events by category per contributor and load date."""
    return a.contributor_activity(_fct(spark, base))


def contributor_retention_weekly(spark: SparkSession, base: str) -> DataFrame:
    return a.contributor_retention(_fct(spark, base))
