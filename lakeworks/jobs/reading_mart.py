"""The reading mart, kept up to date load by load.

A reading's change against the device's previous reading depends on its neighbour, so a new, corrected or withdrawn
reading also changes the one after it. Each run finds the devices' days where that can happen, computes
only those again, and rewrites only the partitions whose rows differ.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.calendar import utc_date
from lakeworks.jobs.glucose import load_reading_batch
from lakeworks.plans import glucose as g
from lakeworks.session import use_utc, work_dir
from lakeworks.sources.landed import read_landed
from lakeworks.sources.tables import (
    Scratch,
    largest_partition,
    overwrite_changed_partitions,
    placed_by_key,
    read_table,
    try_read_table,
    write_table,
)

RUN_ENDS = [dt.datetime(*day, tzinfo=dt.timezone.utc) for day in ((2024, 12, 27), (2025, 1, 8), (2025, 1, 13))]


def mrt_glucose_readings_incremental(spark: SparkSession, base: str, ends: Sequence[dt.datetime] = RUN_ENDS) -> DataFrame:
    """The reading mart after one run for the loads before each of `ends` and one for the rest.

    `changed_in_run` is the last run, from 1, in which a reading entered the mart or any of its values changed.
    """
    use_utc(spark)
    root = work_dir(spark, "mrt_glucose_readings_incremental")
    landed = read_landed(spark, base, "glucose_entries")
    runs = F.size(F.filter(F.array(*[F.lit(end) for end in ends]), lambda end: end <= F.col("_ingested_at"))) + 1
    for run in range(1, len(ends) + 2):
        merge_readings(spark, landed.where(runs == run), root, run)
    return read_table(spark, f"{root}/marts/mrt_glucose_readings")


def merge_readings(spark: SparkSession, batch: DataFrame, root: str, run: int) -> list:
    """Load a batch of landed readings under `root` and bring its mart up to date; returns the rewritten days."""
    raw_t, mart_t = f"{root}/raw/glucose_entries", f"{root}/marts/mrt_glucose_readings"
    with Scratch(spark, "reading-mart") as scratch:
        batch = scratch.stage(batch)  # the load and the search for places read it many times
        mart, old_places = try_read_table(spark, mart_t), None
        if mart is not None:
            # Hashes of ids are enough: a place too many is computed again and stays the same.
            asked = batch.select(F.xxhash64("_id").alias("_key"))
            again = scratch.stage(mart.select(F.xxhash64("entry_id").alias("_key")).join(asked, "_key", "left_semi"))
            old_places = scratch.stage(places_of(mart.join(again, F.xxhash64("entry_id") == again["_key"], "left_semi")))
        load_reading_batch(spark, batch, raw_t, f"{root}/quarantine/glucose_entries")
        loaded = try_read_table(spark, raw_t)
        if loaded is None:
            return []
        if mart is None:
            write_table(_mart(g.stg_glucose_entries(loaded)).withColumn("changed_in_run", F.lit(run)), mart_t, ["reading_date"])
            return []

        places = old_places.union(places_of(g.stg_glucose_entries(g.conform_readings(batch)))).distinct()
        affected = scratch.stage(_affected_days(places_of(g.stg_glucose_entries(loaded)), places))
        needed = affected.select("series", "day").union(affected.where("previous is not null").select("series", "previous")).distinct()
        # Reading days are calendar days: small, bounded sets.
        days = [r[0] for r in affected.select("day").distinct().collect()]
        read_days = [r[0] for r in needed.select("day").distinct().collect()]
        readings = readings_at(g.stg_glucose_entries(loaded.where(F.col("_partition_date").isin(read_days))), needed)
        fresh = readings_at(_mart(readings), affected)
        stored = mart.where(F.col("reading_date").isin(days))
        largest = largest_partition(loaded.where(F.col("_partition_date").isin(days)), "_partition_date")
        merged = scratch.stage(_merged(stored, fresh, affected, run, largest))
        return overwrite_changed_partitions(spark, merged, mart_t, "reading_date", days, clustered=True)


def _merged(stored: DataFrame, fresh: DataFrame, affected: DataFrame, run: int, largest: int) -> DataFrame:
    """The `stored` rows with those of the affected places replaced by `fresh` ones; equal rows keep their run.

    Old and new row meet where their day is written, so the rows are shuffled once. A reading that changed its day
    is a new row there.
    """
    open_places = affected.select("series", "day", F.lit(True).alias("_open"))
    old = with_place(stored).join(open_places, ["series", "day"], "left").select(*stored.columns, "_open")
    both = old.withColumn("_fresh", F.lit(False)).unionByName(
        fresh.withColumns({"changed_in_run": F.lit(run), "_open": F.lit(None).cast("boolean"), "_fresh": F.lit(True)})
    )
    placed, within = placed_by_key(both, "reading_date", ["entry_id"], largest)
    values = F.struct(*[c for c in fresh.columns if c not in within])
    kept = F.when(~F.col("_fresh"), F.struct(values.alias("values"), "changed_in_run", "_open"))
    rows = placed.groupBy(*within).agg(F.max(F.when(F.col("_fresh"), values)).alias("_new"), F.max(kept).alias("_old"))
    new, old = F.col("_new"), F.col("_old")
    rows = rows.where(new.isNotNull() | old["_open"].isNull()).withColumns({
        "_row": F.coalesce(new, old["values"]),
        "changed_in_run": F.when(new.isNull() | new.eqNullSafe(old["values"]), old["changed_in_run"]).otherwise(F.lit(run)),
    })
    return rows.select("reading_date", "entry_id", "_row.*", "changed_in_run").select(*stored.columns)


def _mart(staged: DataFrame) -> DataFrame:
    return g.mrt_glucose_readings(g.fct_glucose_readings(staged))


def with_place(readings: DataFrame) -> DataFrame:
    """Add the device as a key that is never null, and the reading day."""
    series = F.coalesce(F.concat(F.lit("device "), F.col("device")), F.lit(""))
    return readings.withColumns({"series": series, "day": utc_date("reading_timestamp")})


def places_of(readings: DataFrame) -> DataFrame:
    return with_place(readings).select("series", "day").distinct()


def readings_at(readings: DataFrame, places: DataFrame) -> DataFrame:
    return with_place(readings).join(places.select("series", "day"), ["series", "day"], "left_semi").select(*readings.columns)


def _affected_days(filled: DataFrame, touched: DataFrame) -> DataFrame:
    """Return (series, day, previous): the `touched` days of each device and the next day with readings after each.

    `previous` is the last day with readings before it, which holds the neighbour of the day's first reading.
    The window is over a device's days, not its readings.
    """
    days = filled.select("*", F.lit(True).alias("filled"), F.lit(False).alias("touched")).union(
        touched.select("*", F.lit(False), F.lit(True))
    )
    days = days.groupBy("series", "day").agg(F.bool_or("filled").alias("filled"), F.bool_or("touched").alias("touched"))
    earlier = Window.partitionBy("series").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns(
        {name: F.max(F.when(F.col(flag), F.col("day"))).over(earlier) for name, flag in (("previous", "filled"), ("last_touched", "touched"))}
    )
    follows = F.col("last_touched").isNotNull() & (F.col("previous").isNull() | (F.col("last_touched") >= F.col("previous")))
    return days.where(F.col("touched") | follows).select("series", "day", "previous")
