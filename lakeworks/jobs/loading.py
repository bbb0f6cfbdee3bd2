"""Loading landed batches into stored tables: latest-wins merges with quarantine, and appends.

A latest-wins load keeps, per key, the newest version seen so far across the stored table, its
quarantine and the batch, so loading the same loads again, or in another split, or out of order,
gives the same stored rows. Versions that break the feed's rules go to the quarantine table with
the names of the rules they break, and their key leaves the main table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.dedup import first_per_key, latest_per_key
from lakeworks.operators.loading import append_new, content_hash
from lakeworks.sources.tables import (
    MergeResult,
    Scratch,
    append_counted,
    append_table,
    for_partitioned_write,
    merge_into_table,
    overwrite_changed_partitions,
    placed_by_key,
    read_table,
    try_read_table,
)


@dataclass
class LoadResult:
    rows_in_batch: int
    rows_inserted: int
    rows_deleted: int
    rows_quarantined: int
    partitions: list  # partition values of the main table that gained or lost rows


def new_run_id() -> str:
    return uuid.uuid4().hex


def load_latest_wins(
    spark: SparkSession,
    batch: DataFrame,
    *,
    table: str,
    quarantine: str,
    keys: Sequence[str],
    order: Sequence[str],
    failures: Callable[[], Column] | None,
    partition_col: str,
    output_columns: Sequence[str],
    content_columns: Sequence[str],
    run_id: str | None = None,
) -> LoadResult:
    """Merge a batch into `table` by `keys`; the newest version by `order` wins.

    Keys whose newest version is stored already stay untouched, so a replay rewrites nothing. `failures()` returns the array of rule names a row breaks; failing winners go to
    `quarantine` (partitioned by load day) and their keys leave `table`.
    """
    keys, run_id = list(keys), run_id or new_run_id()
    rules = failures() if failures is not None else F.array().cast("array<string>")
    incoming = latest_per_key(batch, keys, order)
    if try_read_table(spark, table) is None and try_read_table(spark, quarantine) is None:
        passed = for_partitioned_write(incoming.where(F.size(rules) == 0), [partition_col])
        # The hash is added after the shuffle, which it would make a fifth larger.
        passed = passed.select(*output_columns, content_hash(content_columns).alias("_record_id"), F.lit(run_id).alias("_run_id"))
        main = merge_into_table(spark, table, passed, keys, partition_col, clustered=True)
        failed = _failed_winners(spark, latest_per_key(batch.where(F.size(rules) > 0), keys, order), table, keys)
        failed = failed.withColumns({"_failed_rules": rules, "_run_id": F.lit(run_id), "_load_date": F.to_date("_ingested_at")})
        n_failed = merge_into_table(spark, quarantine, failed, keys, "_load_date").rows_inserted
        return LoadResult(batch.count(), main.rows_inserted, main.rows_deleted, n_failed, main.partitions_written)
    stored = {path: rows for path in (table, quarantine) if (rows := try_read_table(spark, path)) is not None}
    with Scratch(spark, "load") as scratch:
        disputed = scratch.stage(_disputed_keys(batch, stored.values(), keys, partition_col, F.size(rules) > 0))
        plain = batch.join(disputed, F.xxhash64(*keys) == F.col("_key"), "left_anti")
        added, days = _append_plain(plain, table, keys, order, partition_col, output_columns, content_columns, run_id)

        def of_disputed(rows: DataFrame) -> DataFrame:
            return rows.join(disputed, F.xxhash64(*keys) == F.col("_key"), "left_semi")

        latest = of_disputed(batch).withColumn("_stored", F.lit(False))
        for rows in stored.values():
            cols = [c for c in batch.columns if c in rows.columns]
            prior = of_disputed(rows.dropna(subset=keys)).select(*cols, F.lit(True).alias("_stored"))
            latest = latest.unionByName(prior, allowMissingColumns=True)
        latest = latest_per_key(latest, keys, [*order, "_stored"]).where(~F.col("_stored")).drop("_stored")
        latest = latest.withColumn("_record_id", content_hash(content_columns))
        if table in stored:  # the table lacks fields that are only parsed, so an equal delivery can win above
            delivery = [c for c in order if c in output_columns and c not in content_columns and c not in keys]
            same = [*keys, "_record_id", *delivery]
            latest = latest.join(of_disputed(stored[table]).select(*same), same, "left_anti")

        # Cut lineage once: the checked rows feed both sinks and the counters.
        checked = scratch.stage(latest.withColumn("_failed_rules", rules))
        passed = checked.where(F.size("_failed_rules") == 0).select(
            *output_columns,
            "_record_id",
            F.lit(run_id).alias("_run_id"),
        )
        failed = checked.where(F.size("_failed_rules") > 0).drop("_record_id").withColumns(
            {"_run_id": F.lit(run_id), "_load_date": F.to_date("_ingested_at")}
        )
        all_keys = checked.select(*keys)
        main: MergeResult = merge_into_table(spark, table, passed, keys, partition_col, delete_keys=all_keys)
        merge_into_table(spark, quarantine, failed, keys, "_load_date", delete_keys=all_keys)
        n_failed = checked.where(F.size("_failed_rules") > 0).count()
    partitions = sorted({*days, *main.partitions_written}, key=lambda v: (v is not None, v))
    return LoadResult(batch.count(), added + main.rows_inserted, main.rows_deleted, n_failed, partitions)


def _disputed_keys(
    batch: DataFrame, stored: Iterable[DataFrame], keys: Sequence[str], partition_col: str, fails: Column
) -> DataFrame:
    """Hashes (`_key`) of the batch's keys that are stored already, lie on several days or have a failing version.

    All other keys are new, and their newest version can be picked and written day by day. Only hashes and day
    numbers are shuffled. Keys that share a hash are disputed at worst, which changes no result.
    """
    key, known, unclear = F.xxhash64(*keys).alias("_key"), -(2**31), -(2**31) + 1  # below any day's number
    day = F.when(fails, unclear).otherwise(F.coalesce(F.unix_date(partition_col), F.lit(unclear)))
    marks = batch.select(key, day.alias("_day"))
    for rows in stored:
        marks = marks.union(rows.select(key, F.lit(known)))
    days = marks.groupBy("_key").agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    return days.where((F.col("_first") != F.col("_last")) | (F.col("_first") == unclear)).select("_key")


def _append_plain(
    plain: DataFrame, table: str, keys: Sequence[str], order: Sequence[str], partition_col: str,
    output_columns: Sequence[str], content_columns: Sequence[str], run_id: str,
) -> tuple[int, list]:
    """Append the newest version of each new key; returns the number of rows and their partition values."""
    placed, within = placed_by_key(plain, partition_col, keys)
    rows = latest_per_key(placed, within, order).select(
        *output_columns, content_hash(content_columns).alias("_record_id"), F.lit(run_id).alias("_run_id")
    )
    return append_counted(rows, table, partition_col, clustered=True)


def _failed_winners(spark: SparkSession, failing: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows of `failing` (each key's newest failing version) whose key a first load did not store in `table`.

    Only the keys in question are looked up, so the whole batch isn't kept aside for them.
    """
    stored = try_read_table(spark, table)
    if stored is None:
        return failing

    def same_key(a: DataFrame, b: DataFrame) -> Column:
        return reduce(and_, [a[k].eqNullSafe(b[k]) for k in keys])

    asked = failing.select(*keys)
    found = stored.select(*keys).join(asked, same_key(stored, asked), "left_semi")
    return failing.join(found, same_key(failing, found), "left_anti")


def merge_snapshots(
    spark: SparkSession,
    batch: DataFrame,
    *,
    versions: str,
    history: str,
    model: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order: Sequence[str],
    partition_col: str,
) -> list:
    """Merge dated snapshots into a stored history that holds, per key, what the newest snapshot says.

    `keys` contain the load date `partition_col`. `versions` stores the newest snapshot of each key, valid or not, so late
    and repeated batches are compared with what came before, in any order; `history` stores `model` of
    it. A snapshot that the model rejects thus removes the row that an earlier one had left. Both tables are read and
    written for the batch's load dates only. Returns these dates.
    """
    # Load dates are calendar days: a small, bounded set.
    dates = sorted(r[0] for r in batch.select(partition_col).distinct().collect())
    if not dates:
        return []
    newest = latest_per_key(batch, keys, order)
    stored = try_read_table(spark, versions)
    if stored is not None:
        known = stored.where(F.col(partition_col).isin(dates)).select(*newest.columns)
        newest = latest_per_key(known.unionByName(newest), keys, order)
    overwrite_changed_partitions(spark, newest, versions, partition_col, dates)
    current = model(read_table(spark, versions).where(F.col(partition_col).isin(dates)))
    overwrite_changed_partitions(spark, current, history, partition_col, dates)
    return dates


def append_new_content(
    spark: SparkSession,
    batch: DataFrame,
    *,
    table: str,
    content_columns: Sequence[str],
    order: Sequence[str],
    partition_col: str,
    run_id: str | None = None,
) -> int:
    """Append rows whose whole business content is not stored yet and not earlier in the batch.

    Content equality (NULL equal to NULL) is a SHA-256 over the business columns, stored as
    `_record_id`; the stored copy keeps the lineage of the first load that delivered it.
    """
    run_id = run_id or new_run_id()
    hashed = batch.withColumn("_record_id", content_hash(content_columns))
    first = first_per_key(hashed, ["_record_id"], order)
    new = append_new(try_read_table(spark, table), first, "_record_id").drop("_record_id")
    # The hash is made again after the shuffle, which it would make much larger.
    placed = for_partitioned_write(new, [partition_col])
    rows, seen = placed.withColumns({"_record_id": content_hash(content_columns), "_run_id": F.lit(run_id)}), Observation()
    append_table(rows.observe(seen, F.count(F.lit(1)).alias("rows")), table, [partition_col], clustered=True)
    return seen.get.get("rows") or 0


def append_all(spark: SparkSession, batch: DataFrame, *, table: str, partition_col: str) -> int:
    """Append every row, repeats included (not idempotent: a replay doubles the rows)."""
    n = batch.count()
    append_table(batch, table, [partition_col])
    return n
