"""Stored histories and the reading mart after several runs, against one run over everything."""

import datetime as dt
import itertools

import pytest
from lake_compare import data_dir

from lakeworks.jobs import glucose, pipelines, reading_mart, repositories
from lakeworks.plans import glucose as g
from lakeworks.plans import repositories as r
from lakeworks.session import work_dir
from lakeworks.sources.landed import read_landed
from lakeworks.sources.tables import read_table

DAY = dt.date(2025, 1, 6)
PROFILE = "id long, login string, name string, followers long, following long, public_repos long, created_at string, _load_id string, _ingested_at timestamp, _partition_date date"


def snapshot(user, hour, followers, day=DAY):
    return (user, f"user{user}", None, followers, 1, 1, "2020-01-01T00:00:00Z", f"load{hour:02}", dt.datetime(2025, 1, 6, hour), day)


def files_of(spark, path):
    return sorted(row[0] for row in read_table(spark, path).select("_metadata.file_path").distinct().collect())


# Made-up snapshots: user 1 ends with an invalid one, user 2 with a later valid one.
BATCHES = [[snapshot(1, 6, 50), snapshot(2, 6, 7)], [snapshot(1, 12, -1), snapshot(2, 12, -1)], [snapshot(2, 18, 9), snapshot(3, 18, 5, DAY + dt.timedelta(1))]]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1], [1, 2, 0, 1]])
def test_profile_history_in_any_order(spark, order):
    root = work_dir(spark, "profiles")
    for i in order:
        pipelines.store_profile_snapshots(spark, spark.createDataFrame(BATCHES[i], PROFILE), root)
    history = f"{root}/silver/stg_profile_history"
    every = spark.createDataFrame(list(itertools.chain(*BATCHES)), PROFILE)
    assert sorted(map(tuple, read_table(spark, history).collect())) == sorted(map(tuple, r.stg_profile_history(every).collect()))
    assert {(row.id, row.followers) for row in read_table(spark, f"{root}/raw/user_profile").collect()} == {(2, 9), (3, 5)}
    files = [files_of(spark, t) for t in (history, f"{root}/raw/user_profile", f"{root}/quarantine/user_profile")]
    pipelines.store_profile_snapshots(spark, every, root)
    assert files == [files_of(spark, t) for t in (history, f"{root}/raw/user_profile", f"{root}/quarantine/user_profile")]


def test_profile_history_of_all_polls(spark):
    base = data_dir("odd")
    found = pipelines.refresh_profile_history(spark, base)
    expected = repositories.stg_profile_history(spark, base).select(*found.columns)
    assert not found.exceptAll(expected).count() and found.count() == expected.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reading_mart_run_by_run(spark, scale):
    landed = read_landed(spark, data_dir(scale), "glucose_entries")
    before, last_change = {}, {}
    for run, end in enumerate([*reading_mart.RUN_ENDS, dt.datetime(2100, 1, 1)], 1):
        loaded = g.load_readings(landed.where(landed["_ingested_at"] < end))
        rows = {row.entry_id: tuple(row) for row in reading_mart._mart(g.stg_glucose_entries(loaded)).collect()}
        last_change = {i: last_change[i] if before.get(i) == row else run for i, row in rows.items()}
        before = rows
    found = reading_mart.mrt_glucose_readings_incremental(spark, data_dir(scale))
    values = glucose.mrt_glucose_readings(spark, data_dir(scale)).columns
    assert {row.entry_id: tuple(row) for row in found.select(*values).collect()} == before
    assert {row.entry_id: row.changed_in_run for row in found.collect()} == last_change


def test_a_merge_loads_its_own_readings_not_the_whole_feed(spark, monkeypatch):
    def stop(_, batch, *tables):
        raise LookupError(batch.inputFiles())

    monkeypatch.setattr(reading_mart, "load_reading_batch", stop)
    with pytest.raises(LookupError) as stopped:
        reading_mart.mrt_glucose_readings_incremental(spark, data_dir("sf0.001"))
    files = stopped.value.args[0]
    assert files and not any("glucose_entries" in file for file in files)
