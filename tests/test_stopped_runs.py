"""Refreshes that break off: the next run, given only new polls, ends with the same tables as one run over all."""

import datetime as dt
import tempfile

import pytest
from lake_compare import data_dir
from pyspark.sql import functions as F

from lakeworks.jobs import activity, glucose, glucose_refresh, pipelines
from lakeworks.operators.quality import QualityGateError
from lakeworks.sources.landed import read_landed
from lakeworks.sources.tables import read_table

SPLIT = dt.datetime(2025, 2, 20, tzinfo=dt.timezone.utc)


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def in_two_parts(spark, table):
    """Landed folders with the polls before and after SPLIT, and one with all."""
    landed = read_landed(spark, data_dir("sf0.001"), table)
    for part in (F.col("_ingested_at") < SPLIT, F.col("_ingested_at") >= SPLIT, F.lit(True)):
        folder = new_folder()
        landed.where(part).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
        yield folder


def same(spark, table, *roots):
    one, other = [read_table(spark, f"{root}/{table}") for root in roots]
    columns = [c for c in one.columns if c not in ("_run_id",)]
    return not one.select(columns).exceptAll(other.select(columns)).count() and one.count() == other.count()


def test_glucose_run_stopped_by_its_gate(spark, monkeypatch):
    early, late, every = in_two_parts(spark, "glucose_entries")
    root, whole = new_folder(), new_folder()
    assert pipelines.refresh_glucose_marts(spark, early, root).count() == 0  # too old on the reporting date
    monkeypatch.setattr(pipelines.q, "enforce_gate", lambda *_: None)
    pipelines.refresh_glucose_marts(spark, late, root)
    pipelines.refresh_glucose_marts(spark, every, whole)
    assert same(spark, "gold/fct_daily_glucose_metrics", root, whole)
    assert same(spark, "marts/mrt_glucose_overview", root, whole)


@pytest.mark.parametrize("broken", ["stg_activity_events", "fct_daily_activity_metrics", "event_rowcount_parity"])
def test_activity_run_stopped_halfway(spark, monkeypatch, broken):
    early, late, every = in_two_parts(spark, "user_events")
    root, whole = new_folder(), new_folder()
    with monkeypatch.context() as patched:
        patched.setattr(pipelines.a, broken, lambda *_: (_ for _ in ()).throw(QualityGateError("stopped for the test")))
        with pytest.raises(QualityGateError):
            pipelines.refresh_activity_marts(spark, early, root)
    pipelines.refresh_activity_marts(spark, late, root)
    pipelines.refresh_activity_marts(spark, every, whole)
    for table in ("gold/fct_activity_events", "gold/fct_daily_activity_metrics", "marts/mrt_activity_overview"):
        assert same(spark, table, root, whole)


def test_load_backfill_load_on_one_root(spark):
    base, root = data_dir("sf0.001"), new_folder()
    tables = f"{root}/raw/glucose_entries", f"{root}/quarantine/glucose_entries"
    polls = read_landed(spark, base, "glucose_entries")
    glucose.load_reading_batch(spark, polls, *tables)
    before = [read_table(spark, t).select("_id", "_record_id" if t == tables[0] else "_load_id") for t in tables]
    before = [sorted(map(tuple, t.collect())) for t in before]
    pipelines.backfill_glucose_days(spark, base, root=root)
    after = [read_table(spark, t).select("_id", "_record_id" if t == tables[0] else "_load_id") for t in tables]
    assert [sorted(map(tuple, t.collect())) for t in after] == before
    glucose.load_reading_batch(spark, polls, *tables)


def test_stopped_runs_end_like_the_plain_models(spark):
    base, root = data_dir("sf0.001"), new_folder()
    found = pipelines.recover_stopped_refreshes(spark, base, root=root)
    stored, plain = read_table(spark, f"{root}/silver/fct_glucose_readings"), glucose.fct_glucose_readings(spark, base)
    assert plain.select(stored.columns).exceptAll(stored).count() == 0 and plain.count() == stored.count()
    for model, day, values in (
        (glucose.fct_daily_glucose_metrics, "reading_date", ["reading_count", "avg_glucose_mg_dl"]),
        (activity.fct_daily_activity_metrics, "activity_date", ["total_events", "unique_contributors_count"]),
    ):
        expected = {row[0]: row for row in model(spark, base).select(day, *values).collect()}
        assert {row[0]: row for row in found.where(f"{values[0]} is not null").select("day", *values).collect()} == expected
    assert glucose_refresh.update_glucose_tables(spark, root) == []  # nothing new, nothing to do


def test_a_run_loads_its_own_readings_not_the_whole_feed(spark, monkeypatch):
    def stop(_, batch, root):
        raise LookupError(batch.inputFiles())

    monkeypatch.setattr(pipelines, "_load_readings", stop)
    with pytest.raises(LookupError) as stopped:
        pipelines.recover_stopped_refreshes(spark, data_dir("sf0.001"))
    files = stopped.value.args[0]
    assert files and not any("glucose_entries" in file for file in files)
