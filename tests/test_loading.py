"""Load strategies on small literal batches: dedup, append, upsert, replay, schema changes."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.jobs import activity, loading
from lakeworks.jobs.loading import append_all, append_new_content, load_latest_wins
from lakeworks.operators.dedup import first_per_key, latest_per_key
from lakeworks.operators.loading import conform_to_schema, evolve_union, flatten_records, sync_columns, upsert
from lakeworks.sources.tables import merge_into_table, read_table

# Water-gauge reports, made up for these tests: `turn` is the order of arrival.
SCHEMA = "turn int, gauge string, level int, _partition_date date"
MONDAY, TUESDAY = dt.date(2023, 5, 1), dt.date(2023, 5, 2)


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _stored(spark, table):
    rows = [(r.gauge, r.level, r._partition_date) for r in read_table(spark, table).collect()]
    return sorted(rows, key=str)


def test_one_row_per_key_with_ties_and_null_keys(spark):
    rows = [(2, "north", 31, MONDAY), (2, "north", 30, MONDAY), (None, "north", 5, MONDAY), (1, None, 7, MONDAY), (4, None, None, TUESDAY)]
    df = spark.createDataFrame(rows, SCHEMA)
    last = {r.gauge: r.level for r in latest_per_key(df, ["gauge"], ["turn", "level"]).collect()}
    first = {r.gauge: r.level for r in first_per_key(df, ["gauge"], ["turn", "level"]).collect()}
    assert last == {"north": 31, None: None}  # a tie goes to the greater level; null keys are one key
    assert first == {"north": 5, None: 7}  # a null turn ranks lowest


def test_late_delivery_of_known_content_adds_nothing(spark):
    table = f"{_folder()}/t"

    def append(rows):
        batch = spark.createDataFrame(rows, SCHEMA).withColumn("_ingested_at", F.lit(dt.datetime(2023, 5, 3)))
        return append_new_content(
            spark, batch, table=table, content_columns=["gauge", "level"], order=["turn"], partition_col="_partition_date"
        )

    assert append([(5, "south", 12, TUESDAY), (6, "south", None, TUESDAY), (7, "south", None, TUESDAY)]) == 2
    assert append([(1, "south", 12, MONDAY), (2, None, 12, MONDAY)]) == 1
    assert _stored(spark, table) == [("south", 12, TUESDAY), ("south", None, TUESDAY), (None, 12, MONDAY)]


def test_new_content_is_appended_without_keeping_it_aside(spark, monkeypatch):
    monkeypatch.setattr(loading, "Scratch", None)
    table = f"{_folder()}/t"
    for rows, added in (([(2, "south", 12, TUESDAY), (1, "south", 12, MONDAY)], 1), ([(3, "south", 12, MONDAY), (4, "west", 8, TUESDAY)], 1)):
        batch = spark.createDataFrame(rows, SCHEMA)
        assert added == append_new_content(
            spark, batch, table=table, content_columns=["gauge", "level"], order=["turn"], partition_col="_partition_date"
        )
    assert _stored(spark, table) == [("south", 12, MONDAY), ("west", 8, TUESDAY)]
    assert read_table(spark, table).select("_record_id").distinct().count() == 2


def test_append_all_keeps_every_repeat(spark):
    table, batch = f"{_folder()}/t", spark.createDataFrame([(1, "east", 3, MONDAY)] * 3, SCHEMA)
    assert [append_all(spark, batch, table=table, partition_col="_partition_date") for _ in range(2)] == [3, 3]
    assert _stored(spark, table) == [("east", 3, MONDAY)] * 6


def test_merge_counts_and_deletes_keys_without_new_rows(spark):
    table = f"{_folder()}/t"
    start = spark.createDataFrame([(1, "east", 3, MONDAY), (1, "west", 4, TUESDAY), (1, "north", 5, TUESDAY)], SCHEMA)
    assert merge_into_table(spark, table, start, ["gauge"], "_partition_date").rows_inserted == 3
    keys = spark.createDataFrame([("east",), ("west",), ("unknown",)], "gauge string")
    result = merge_into_table(spark, table, start.where("gauge = 'west'").withColumn("level", F.lit(9)), ["gauge"], "_partition_date", keys)
    assert (result.rows_inserted, result.rows_deleted) == (1, 2)
    assert _stored(spark, table) == [("north", 5, TUESDAY), ("west", 9, TUESDAY)]


def test_merge_counts_rows_without_a_partition_value(spark):
    table = f"{_folder()}/t"
    start = [(1, "east", 3, None), (1, "west", 4, TUESDAY), (1, None, 5, TUESDAY)]
    later = [(2, "east", 6, None), (2, "west", 7, MONDAY), (2, None, 8, TUESDAY)]
    results = [merge_into_table(spark, table, spark.createDataFrame(rows, SCHEMA), ["gauge"], "_partition_date") for rows in (start, later)]
    assert [(r.rows_inserted, r.rows_deleted, r.partitions_written) for r in results] == [
        (3, 0, [None, TUESDAY]), (3, 2, [None, MONDAY, TUESDAY])
    ]
    assert _stored(spark, table) == [("east", 6, None), ("west", 7, MONDAY), (None, 5, TUESDAY), (None, 8, TUESDAY)]


def test_upsert_moves_a_key_and_empties_its_old_partition(spark):
    table = f"{_folder()}/t"
    for day, level in ((MONDAY, 1), (TUESDAY, 2)):
        merge_into_table(spark, table, spark.createDataFrame([(1, "east", level, day)], SCHEMA), ["gauge"], "_partition_date")
    assert _stored(spark, table) == [("east", 2, TUESDAY)]


def test_pure_upsert_replaces_whole_rows(spark):
    stored = spark.createDataFrame([(1, "east", 3, MONDAY), (1, "west", 4, MONDAY)], SCHEMA)
    batch = spark.createDataFrame([(2, "west", None, TUESDAY), (2, "south", 8, TUESDAY)], SCHEMA)
    assert {(r.gauge, r.level) for r in upsert(stored, batch, ["gauge"]).collect()} == {("east", 3), ("west", None), ("south", 8)}


def test_a_failing_correction_removes_its_reading_for_good(spark):
    folder = _folder()
    table, quarantine = f"{folder}/t", f"{folder}/q"

    def load(*rows):
        return load_latest_wins(
            spark, spark.createDataFrame(rows, SCHEMA).withColumn("_ingested_at", F.lit(dt.datetime(2023, 5, 3))),
            table=table, quarantine=quarantine, keys=["gauge"], order=["turn"],
            failures=lambda: F.filter(F.array(F.when(F.col("level") > 90, F.lit("too high"))), lambda rule: rule.isNotNull()),
            partition_col="_partition_date", output_columns=["gauge", "level", "_partition_date", "turn"], content_columns=["gauge", "level"],
        )

    load((3, "east", 50, TUESDAY), (3, "west", 60, TUESDAY))
    assert load((4, "west", 99, TUESDAY)).rows_quarantined == 1
    load((1, "west", 10, MONDAY), (1, "east", 11, MONDAY))  # delivered late: older than what is known
    assert _stored(spark, table) == [("east", 50, TUESDAY)]
    assert [(r.gauge, r._failed_rules) for r in read_table(spark, quarantine).collect()] == [("west", ["too high"])]


def test_a_later_load_leaves_the_files_of_a_day_that_only_gains_rows(spark):
    folder = _folder()

    def load(*rows):
        return load_latest_wins(
            spark, spark.createDataFrame(rows, SCHEMA).withColumn("_ingested_at", F.lit(dt.datetime(2023, 5, 3))),
            table=f"{folder}/t", quarantine=f"{folder}/q", keys=["gauge"], order=["turn"], failures=None,
            partition_col="_partition_date", output_columns=["gauge", "level", "_partition_date", "turn"], content_columns=["gauge", "level"],
        )

    def files(day):
        return {name for name in read_table(spark, f"{folder}/t").inputFiles() if f"_partition_date={day}" in name}

    load((1, "east", 50, MONDAY), (1, "west", 60, TUESDAY))
    monday, tuesday = files(MONDAY), files(TUESDAY)
    result = load((2, "north", 1, MONDAY), (3, "north", 2, MONDAY), (2, "west", 61, TUESDAY), (3, "south", 4, MONDAY), (4, "south", 5, TUESDAY))
    assert (result.rows_inserted, result.rows_deleted, result.partitions) == (3, 1, [MONDAY, TUESDAY])
    assert _stored(spark, f"{folder}/t") == [("east", 50, MONDAY), ("north", 2, MONDAY), ("south", 5, TUESDAY), ("west", 61, TUESDAY)]
    assert monday < files(MONDAY) and not tuesday & files(TUESDAY)


def test_a_new_column_is_null_in_older_rows(spark):
    stored = spark.createDataFrame([(1, "east", 3, MONDAY)], SCHEMA)
    wider = spark.createDataFrame([(2, "west", 0.5)], "turn int, gauge string, flow double")
    assert {(r.gauge, r.flow) for r in evolve_union(stored, wider).collect()} == {("east", None), ("west", 0.5)}


def test_conform_fills_declared_and_drops_other_columns(spark):
    declared = T.StructType([T.StructField("level", T.LongType()), T.StructField("river_name", T.StringType())])
    out = conform_to_schema(spark.createDataFrame([("17", 1), ("deep", 2)], "level string, gaugeNo int"), declared)
    assert out.columns == ["level", "river_name"] and {tuple(r) for r in out.collect()} == {(17, None), (None, None)}


def test_conform_parses_text_to_timestamp_and_snake_cases(spark):
    declared = T.StructType([T.StructField("date_string", T.TimestampType())])
    batch = spark.createDataFrame([("2025-01-15T10:30:05.123+05:30",), ("2025-02-30T10:00:00Z",), ("",)], "dateString string")
    got = [r.date_string for r in conform_to_schema(batch, declared).collect()]
    assert got == [dt.datetime(2025, 1, 15, 5, 0, 5, 123000), None, None]


def test_sync_columns_adds_drops_and_retypes(spark):
    stored = spark.createDataFrame([(1, "7", 1)], "event_id bigint, hour_of_day string, legacy_flag int")
    model = spark.createDataFrame([(2, 8, 3)], "event_id bigint, hour_of_day int, week_of_year int")
    synced = sync_columns(stored, model)
    assert synced.schema == model.schema
    assert synced.collect()[0].asDict() == {"event_id": 1, "hour_of_day": 7, "week_of_year": None}


def test_flatten_nested_and_null_struct(spark):
    df = spark.createDataFrame(
        [(1, {"id": 5, "login": "ada"}), (2, None)], "id bigint, actor struct<id: bigint, login: string>"
    )
    rows = flatten_records(df).orderBy("id").collect()
    assert flatten_records(df).columns == ["id", "actor__id", "actor__login"]
    assert rows[1].actor__login is None


def test_stored_snapshot_loads_equal_their_pure_form(spark):
    from lake_compare import data_dir
    from lakeworks.jobs import repositories as R
    from lakeworks.plans import repositories as r
    from lakeworks.sources.landed import read_landed

    base = data_dir("odd")
    for job, pure, table in ((R.load_user_repos, r.loaded_repos, "user_repos"), (R.load_user_profile, r.loaded_profiles, "user_profile")):
        stored = job(spark, base)
        want = pure(read_landed(spark, base, table))
        assert stored.count() == want.count()
        assert stored.exceptAll(want).count() == 0


def test_rows_after_stored_max_variants(spark):
    from lakeworks.operators.loading import rows_after_stored_max

    d = dt.date
    source = spark.createDataFrame([(d(2025, 1, 1),), (d(2025, 1, 2),), (d(2025, 1, 3),)], "day date")
    stored = spark.createDataFrame([(d(2025, 1, 2),)], "day date")
    empty = spark.createDataFrame([], "day date")

    def days(df):
        return sorted(r.day.day for r in df.collect())

    assert days(rows_after_stored_max(source, stored, "day")) == [3]
    assert days(rows_after_stored_max(source, stored, "day", inclusive=True)) == [2, 3]
    # An empty target loads everything, with or without a floor.
    assert days(rows_after_stored_max(source, empty, "day")) == [1, 2, 3]
    assert days(rows_after_stored_max(source, empty, "day", floor=d(1900, 1, 1))) == [1, 2, 3]
    assert days(rows_after_stored_max(source, None, "day")) == [1, 2, 3]


def test_an_event_fetched_again_with_other_content_fails_uniqueness(spark):
    from lakeworks.jobs.activity import load_event_batch
    from lakeworks.jobs.quality import RAW_EVENTS_SUITE
    from lakeworks.operators import quality as q
    from lakeworks.sources.landed import LANDED_SCHEMAS

    def event(number, kind, payload, load):
        return (number, kind, "2023-05-01 08:00:00", None, None, payload, load, dt.datetime(2023, 5, 1, 9), MONDAY)

    table = f"{_folder()}/events"
    for load, rows in {"a": [(70, "ForkEvent", "{}"), (71, None, None)], "b": [(70, "ForkEvent", "{}"), (70, "ForkEvent", "{1}")]}.items():
        load_event_batch(spark, spark.createDataFrame([event(*r, load) for r in rows], LANDED_SCHEMAS["user_events"]), table)
    results = {r.check_name: r.failed_count for r in q.run_suite(read_table(spark, table), "user_events", RAW_EVENTS_SUITE).collect()}
    assert (results["unique_id"], results["not_null_type"], results["not_null_id"]) == (2, 1, 0)


def test_command_line_runner_writes_a_job_result(spark):
    from lake_compare import data_dir
    from lakeworks.__main__ import main

    out = f"{_folder()}/out"
    main(["catalog.fct_creatures_by_generation", "--base", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_a_first_load_splits_its_batch_without_keeping_it_aside(spark, monkeypatch):
    monkeypatch.setattr(loading, "Scratch", None)
    folder = _folder()
    rows = [(1, "east", 99, MONDAY), (2, "east", 5, MONDAY), (1, "west", 6, MONDAY), (2, "west", 98, MONDAY),
            (1, None, 97, MONDAY), (2, None, 7, TUESDAY), (1, "north", 95, MONDAY), (2, "north", 96, MONDAY)]
    result = load_latest_wins(
        spark, spark.createDataFrame(rows, SCHEMA).withColumn("_ingested_at", F.lit(dt.datetime(2023, 5, 3))),
        table=f"{folder}/t", quarantine=f"{folder}/q", keys=["gauge"], order=["turn"],
        failures=lambda: F.filter(F.array(F.when(F.col("level") > 90, F.lit("too high"))), lambda rule: rule.isNotNull()),
        partition_col="_partition_date", output_columns=["gauge", "level", "_partition_date"], content_columns=["gauge", "level"],
    )
    assert (result.rows_in_batch, result.rows_inserted, result.rows_quarantined, result.partitions) == (8, 2, 2, [MONDAY, TUESDAY])
    assert _stored(spark, f"{folder}/t") == [("east", 5, MONDAY), (None, 7, TUESDAY)]
    assert _stored(spark, f"{folder}/q") == [("north", 96, MONDAY), ("west", 98, MONDAY)]


def test_column_sync_computes_the_facts_once(spark, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def counted(hour):
        computed.add(1)
        return hour

    old, new = dt.date(2025, 3, 9), dt.date(2025, 3, 10)
    facts = spark.createDataFrame([(1, old, 10, 5), (2, new, 11, 6)], "event_id long, _partition_date date, week_of_year int, hour_of_day int")
    facts = facts.withColumn("hour_of_day", F.udf(counted, "int")("hour_of_day"))
    monkeypatch.setattr(activity, "_fct", lambda *_: facts)
    merged = activity.sync_model_columns(spark, "").select("event_id", "_partition_date", "week_of_year", "hour_of_day")
    assert sorted(map(tuple, merged.collect())) == [(1, old, None, 5), (2, new, 11, 6)]
    assert computed.value == 2


def test_one_load_date_is_merged_from_events_computed_once(spark, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def counted(kind):
        computed.add(1)
        return kind

    old, new = dt.date(2025, 3, 9), dt.date(2025, 3, 10)
    schema = ", ".join(["id long, type string, created_at string, actor__id long, actor__login string, repo__id long, repo__name string",
                        "payload string, _load_id string, _ingested_at timestamp, _partition_date date"])
    # Made-up events: 2 comes again on the new date, 3 has no type, 4 lacks everything else that may be missing.
    rows = [(1, "PushEvent", old), (2, "PushEvent", old), (2, "ForkEvent", new), (3, None, new), (4, "OtherEvent", new)]
    events = spark.createDataFrame(
        [(i, kind, f"{day}T08:00:00Z", None, None, None, None, "{}", str(day), dt.datetime(2025, 3, 11), day) for i, kind, day in rows], schema
    )
    monkeypatch.setattr(activity, "events", lambda *_: events.withColumn("type", F.udf(counted, "string")("type")))
    merged = activity.incremental_activity_partition(spark, "").select("event_id", "event_type", "_partition_date")
    assert sorted(map(tuple, merged.collect())) == [(1, "PushEvent", old), (2, "ForkEvent", new), (4, "OtherEvent", new)]
    assert computed.value == len(rows)
