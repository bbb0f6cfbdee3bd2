"""Streams equal batch loads across restarts; incremental and one-job replays equal brute force."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lake_compare import data_dir
from lakeworks.functions.calendar import ISO8601_PATTERN
from lakeworks.jobs import glucose as JG
from lakeworks.jobs import pipelines as P
from lakeworks.jobs.streams import stream_events, stream_readings
from lakeworks.plans import activity as a
from lakeworks.plans import glucose as g
from lakeworks.sources.landed import read_landed
from lakeworks.sources.tables import read_table


def _land_in_chunks(spark, raw, folder, chunks):
    """Write the landed rows as several files, in load order, to drive a file stream."""
    loads = [r._load_id for r in raw.select("_load_id", "_ingested_at").distinct().orderBy("_ingested_at", "_load_id").collect()]
    size = max(1, len(loads) // chunks + 1)
    for i in range(0, len(loads), size):
        part = raw.where(F.col("_load_id").isin(loads[i : i + size]))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:06d}")
    return len(loads)


def test_reading_stream_restarts_and_equals_batch(spark):
    raw = read_landed(spark, data_dir("odd"), "glucose_entries")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, quarantine, ckpt = f"{root}/landing", f"{root}/t", f"{root}/q", f"{root}/ckpt"
    early = raw.where(F.col("_ingested_at") < F.lit(dt.datetime(2025, 2, 1)))
    late = raw.where(F.col("_ingested_at") >= F.lit(dt.datetime(2025, 2, 1)))
    _land_in_chunks(spark, early, f"{landing}/a", 3)
    stream_readings(spark, f"{landing}/*/*/*.parquet", table, quarantine, ckpt, max_files_per_trigger=1)
    first = read_table(spark, table).select(*g.LOADED_COLUMNS)
    assert first.exceptAll(g.load_readings(early)).count() == 0
    # More files land; the restarted stream picks up only those, late corrections included.
    _land_in_chunks(spark, late, f"{landing}/b", 2)
    stream_readings(spark, f"{landing}/*/*/*.parquet", table, quarantine, ckpt, max_files_per_trigger=1)
    # A run with nothing new changes nothing.
    stream_readings(spark, f"{landing}/*/*/*.parquet", table, quarantine, ckpt)
    final = read_table(spark, table).select(*g.LOADED_COLUMNS)
    want = g.load_readings(raw)
    assert final.count() == want.count()
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0


def test_event_stream_skips_redelivered_content(spark):
    raw = read_landed(spark, data_dir("odd"), "user_events")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = f"{root}/landing", f"{root}/t", f"{root}/ckpt"
    _land_in_chunks(spark, raw, landing, 4)
    stream_events(spark, f"{landing}/*/*.parquet", table, ckpt, max_files_per_trigger=1)
    # Replaying the same batch function on everything (as after a failed commit) adds nothing.
    from lakeworks.jobs.activity import load_event_batch

    assert load_event_batch(spark, raw, table) == 0
    got = read_table(spark, table).select(*a.EVENT_COLUMNS)
    want = a.loaded_events(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


# ---------------------------------------------------------------- brute force over loads

_ISO = re.compile(ISO8601_PATTERN)
DIRECTIONS = set(g.DIRECTIONS)


def _parse(text):
    if text is None or not _ISO.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00").replace(" ", "T"))
    except ValueError:
        return None


def _valid(r):
    return (
        r["sgv"] is not None and 1 <= r["sgv"] <= 1000 and r["date"] is not None
        and _parse(r["dateString"]) is not None and (r["direction"] is None or r["direction"] in DIRECTIONS)
    )


def _day(r):
    ts = _parse(r["dateString"])
    return ts.astimezone(dt.timezone.utc).date()


def _loads(raw_pdf):
    order = raw_pdf.groupby("_load_id")["_ingested_at"].max().reset_index().sort_values(["_ingested_at", "_load_id"])
    return list(order["_load_id"])


# Within one load: greatest sgv, then date, then the remaining fields (NULL lowest), the same
# repeatable tie-break the job uses where either row would do.
_IN_LOAD_ORDER = ["sgv", "date", "dateString", "direction", "device", "type", "trend", "utcOffset", "sysTime"]


def _newest_in_load(rows):
    """One row per id within a load."""
    best = {}
    for r in rows:
        key = tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in _IN_LOAD_ORDER)
        if r["_id"] not in best or key > best[r["_id"]][0]:
            best[r["_id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def _raw_pdf(spark, scale):
    pdf = read_landed(spark, data_dir(scale), "glucose_entries").toPandas()
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return pdf


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_strict_replay_equals_a_loop_over_loads(spark, scale):
    pdf = _raw_pdf(spark, scale)
    by_load = {k: grp.to_dict("records") for k, grp in pdf.groupby("_load_id")}
    state, stored, seen = {}, {}, {}
    for load in _loads(pdf):
        state.update(_newest_in_load(by_load[load]))
        ceiling = max(stored) if stored else dt.date(1900, 1, 1)
        days = {}
        for r in state.values():
            if id(r) not in seen:
                ok = _valid(r) and 20 <= r["sgv"] <= 600
                seen[id(r)] = (ok, _day(r) if ok else None)
            ok, d = seen[id(r)]
            if ok:
                days.setdefault(d, []).append(r["sgv"])
        for d, vals in days.items():
            if d > ceiling:
                avg = (Decimal(sum(vals)) / Decimal(len(vals))).quantize(Decimal("0.1"), ROUND_HALF_UP)
                stored[d] = (len(vals), float(avg))
    got = {r.reading_date: (r.reading_count, r.avg_glucose_mg_dl) for r in P.replay_daily_glucose_strict(spark, data_dir(scale)).collect()}
    assert got == stored


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_metrics_equal_a_loop_over_loads(spark, scale):
    pdf = _raw_pdf(spark, scale)
    seen, want = set(), {}
    for load, grp in sorted(pdf.groupby("_load_id"), key=lambda kv: (kv[1]["_ingested_at"].max(), kv[0])):
        ids = set(grp["_id"])
        want[load] = (len(grp), len(ids), len(ids & seen))
        seen |= ids
    got = {r._load_id: (r.rows_in_batch, r.rows_inserted, r.rows_deleted) for r in P.glucose_load_metrics(spark, data_dir(scale)).collect()}
    assert got == want
    assert sum(v[1] - v[2] for v in want.values()) == len(seen)


def test_incremental_daily_metrics_equal_full_rebuild(spark):
    base = data_dir("odd")
    got = P.incremental_daily_glucose_metrics(spark, base)
    full = JG.fct_daily_glucose_metrics(spark, base).select(*got.columns)
    assert got.count() == full.count()
    assert got.exceptAll(full).count() == 0


def test_backfill_equals_load_within_range(spark):
    base = data_dir("odd")
    got = P.backfill_glucose_days(spark, base)
    want = JG.loaded_readings(spark, base).where(F.col("_partition_date").between("2025-01-01", "2025-01-31"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_activity_refresh_in_two_runs_equals_one(spark):
    from lakeworks.sources.tables import read_table as rt

    base = data_dir("odd")
    one = P.refresh_activity_marts(spark, base)
    # Two runs on one folder: first the early polls (a stand-in landing folder), then all of them.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = f"{root}/landed_early"
    read_landed(spark, base, "user_events").where(F.col("_partition_date") < dt.date(2025, 2, 1)).write.parquet(
        f"{early}/user_events.parquet"
    )
    P.refresh_activity_marts(spark, early, root=f"{root}/tables")
    two = P.refresh_activity_marts(spark, base, root=f"{root}/tables")
    assert one.count() == two.count() > 0
    assert one.exceptAll(two).count() == 0
    full = P.a.fct_activity_events(P.a.stg_activity_events(P.a.loaded_events(read_landed(spark, base, "user_events"))))
    stored = rt(spark, f"{root}/tables/gold/fct_activity_events").select(*full.columns)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def test_glucose_refresh_in_two_runs_equals_one(spark):
    base = data_dir("sf0.1")
    one = P.refresh_glucose_marts(spark, base)
    assert one.count() > 0  # the freshness gate passes at this scale
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = f"{root}/landed_early"
    read_landed(spark, base, "glucose_entries").where(F.col("_ingested_at") < dt.datetime(2025, 3, 20)).write.parquet(
        f"{early}/glucose_entries.parquet"
    )
    P.refresh_glucose_marts(spark, early, root=f"{root}/tables")
    two = P.refresh_glucose_marts(spark, base, root=f"{root}/tables")
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    daily = read_table(spark, f"{root}/tables/gold/fct_daily_glucose_metrics").drop("_month")
    full = JG.fct_daily_glucose_metrics(spark, base).select(*daily.columns)
    assert daily.exceptAll(full).count() == 0 and full.exceptAll(daily).count() == 0


def test_repository_refresh_in_two_runs_equals_one(spark):
    base = data_dir("odd")
    one = P.refresh_repository_marts(spark, base)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    repos = read_landed(spark, base, "user_repos")
    for i, part in enumerate([repos.where(F.col("_partition_date") < dt.date(2025, 2, 1)),
                              repos.where(F.col("_partition_date") >= dt.date(2025, 2, 1))]):
        part.write.parquet(f"{root}/landed{i}/user_repos.parquet")
        two = P.refresh_repository_marts(spark, f"{root}/landed{i}", root=f"{root}/tables")
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_bounded_lateness_event_stream_drops_repeats_within_the_watermark(spark):
    from lakeworks.jobs.streams import stream_events_bounded_lateness

    raw = read_landed(spark, data_dir("odd"), "user_events")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = f"{root}/landing", f"{root}/t", f"{root}/ckpt"
    _land_in_chunks(spark, raw, landing, 3)
    # A lateness longer than the whole feed: every repeat falls inside the watermark.
    stream_events_bounded_lateness(spark, f"{landing}/*/*.parquet", table, ckpt, lateness="3650 days", max_files_per_trigger=1)
    got = spark.read.parquet(table).select(*a.EVENT_COLUMNS)
    want = a.loaded_events(raw)
    # Within one micro-batch either copy may be kept, so compare business content only.
    content = a.FLAT_EVENT_CONTENT
    assert got.count() == want.count()
    assert got.select(*content).exceptAll(want.select(*content)).count() == 0


def test_backfill_leaves_other_days_untouched(spark):
    base = data_dir("odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    P.backfill_glucose_days(spark, base, dt.date(2025, 1, 1), dt.date(2025, 1, 10), root=root)
    P.backfill_glucose_days(spark, base, dt.date(2025, 1, 5), dt.date(2025, 1, 20), root=root)
    got = read_table(spark, f"{root}/raw/glucose_entries").select(*g.LOADED_COLUMNS)
    want = JG.loaded_readings(spark, base).where(F.col("_partition_date").between("2025-01-01", "2025-01-20"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
