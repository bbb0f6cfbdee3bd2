"""Stored tables: Parquet folders partitioned by a date column, with merge and overwrite sinks.

There is no table format here (no transaction log): a merge rewrites only the partitions it
touches, with Spark's dynamic partition overwrite: the new files are moved in once all are written,
so a merge may read the table it writes. A partition that the merge leaves empty is
overwritten with an empty file set by Spark as well. This is single-writer and not atomic
across partitions; a catalog with MERGE INTO support is the route for concurrent writers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakeworks.session import work_dir


@dataclass
class MergeResult:
    rows_inserted: int
    rows_deleted: int
    partitions_written: list


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def try_read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None if nothing is stored there yet; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def for_partitioned_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by their partition values before a partitioned write.

    Without it every task writes one file per partition value it holds (tasks x days small
    files). The rebalance hint shuffles by the partition columns and lets adaptive execution
    split large partition values and merge small ones, so files come out evenly sized.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


#: Rows of one partition value that one task puts in order; larger values are divided by key.
ROWS_AT_ONCE = 1_000_000


def largest_partition(df: DataFrame, partition_col: str) -> int:
    """The row count of the most frequent partition value."""
    return df.groupBy(partition_col).count().agg(F.max("count")).collect()[0][0] or 0


def placed_by_key(
    df: DataFrame, partition_col: str, keys: Sequence[str], largest: int | None = None
) -> tuple[DataFrame, list[str]]:
    """Shuffle rows to where their partition is written, all rows of a key together.

    Returns the rows and the columns to group by, so that one row per key can be picked and written without another
    shuffle. `largest` is about the row count of the largest partition value; without it, the rows are counted.
    """
    if largest is None:
        largest = largest_partition(df, partition_col)
    pieces = 1 + largest // ROWS_AT_ONCE
    placed = df.withColumn("_piece", F.pmod(F.xxhash64(*keys), F.lit(pieces))).repartition(partition_col, "_piece")
    return placed, [partition_col, "_piece", *keys]


def compact(df: DataFrame, mode: str = "overwrite") -> DataFrameWriter:
    """A writer with zstd, which halves the hex ids and hashes that other codecs store at full length."""
    return df.write.mode(mode).option("compression", "zstd")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite", clustered: bool = False
) -> None:
    """Write a whole table (a new table, or a full rebuild).

    `clustered` rows come straight from a table with the same partitions, so they need no shuffle.
    """
    writer = compact(df if clustered else for_partitioned_write(df, partition_by), mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), clustered: bool = False) -> None:
    write_table(df, path, partition_by, mode="append", clustered=clustered)


def in_order(values: Iterable) -> list:
    """Partition values in order, a missing one first."""
    return sorted(values, key=lambda v: (v is not None, v))


def append_counted(df: DataFrame, path: str, partition_col: str, clustered: bool = False) -> tuple[int, list]:
    """Append rows; returns their number and partition values, which are counted while the rows are written."""
    value, seen = F.struct(partition_col), Observation()  # a set leaves out nulls, but not structs of them
    placed = df if clustered else for_partitioned_write(df, [partition_col])
    placed = placed.observe(seen, F.count(F.lit(1)).alias("rows"), F.collect_set(value).alias("values"))
    append_table(placed, path, [partition_col], clustered=True)
    return seen.get.get("rows") or 0, in_order(row[0] for row in seen.get.get("values") or [])


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run created (never a table or an input path)."""
    try:
        jvm = spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
        fs.delete(hpath, True)
    except Exception:
        pass


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Expose every stored table under `root/<layer>/<table>` as the temp view `<layer>_<table>`.

    Lists only the two folder levels (driver-side metadata), then reads each table lazily, so
    the layers can be queried with `spark.sql`.
    """
    jvm = spark._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    names = []
    for layer in fs.listStatus(base):
        if not layer.isDirectory() or layer.getPath().getName().startswith(("_", ".")):
            continue
        for table in fs.listStatus(layer.getPath()):
            if not table.isDirectory() or table.getPath().getName().startswith(("_", ".")):
                continue
            df = try_read_table(spark, table.getPath().toString())
            if df is not None:
                name = f"{layer.getPath().getName()}_{table.getPath().getName()}"
                df.createOrReplaceTempView(name)
                names.append(name)
    return sorted(names)


class Scratch:
    """Run-owned staging folders under the shared checkpoint root, removed on exit.

    `stage` writes a DataFrame as Parquet and reads it back: it cuts lineage (a lost executor
    recomputes nothing upstream) and is cheaper than an RDD checkpoint for wide rows. Frames it
    returns must not be used after the `with` block.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.count = spark, work_dir(spark, job), 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        remove_own_folder(self.spark, self.root)

    def stage(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.count}"
        self.count += 1
        compact(df).parquet(path)
        staged = try_read_table(self.spark, path)
        return staged if staged is not None else self.spark.createDataFrame([], df.schema)


def overwrite_partitions(
    spark: SparkSession,
    contents: DataFrame,
    path: str,
    partition_col: str,
    partitions: Sequence | None = None,
    clustered: bool = False,
) -> list:
    """Replace whole partitions of a stored table with `contents`, which may read the table itself.

    `partitions` lists every partition to replace; those without rows in `contents` are
    replaced by an empty file set. `clustered` is as in `write_table`. Returns the replaced partition values.
    """
    value, seen = F.col(partition_col), Observation()
    rows = contents if clustered else for_partitioned_write(contents, [partition_col])
    rows = rows.observe(seen, F.collect_set(value).alias("values"))
    compact(rows).option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    written = seen.get.get("values") or []
    emptied = [p for p in (partitions or []) if p is not None and p not in set(written)]
    if emptied:
        empty = spark.createDataFrame([], contents.drop(partition_col).schema)
        for value in emptied:
            empty.write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
    return sorted(set(written) | set(emptied))


def overwrite_changed_partitions(
    spark: SparkSession, contents: DataFrame, path: str, partition_col: str, partitions: Sequence, clustered: bool = False
) -> list:
    """Make the listed partitions hold exactly `contents`; those that already do are left alone.

    Partitions are compared by their row counts and the sum of their rows' hashes. `clustered` is as in
    `write_table`. Returns the replaced ones.
    """
    stored = try_read_table(spark, path)
    if stored is not None:
        columns = contents.columns
        # Null flags count too: a hash alone skips nulls, so a value that moves to the next column would not show.
        row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")

        def totals(df: DataFrame) -> DataFrame:
            listed = df.where(F.col(partition_col).isin(list(partitions)))
            return listed.groupBy(partition_col).agg(F.count(F.lit(1)).alias("_rows"), F.sum(row).alias("_hashes"))

        same = totals(contents).unionByName(totals(stored)).groupBy(partition_col, "_rows", "_hashes").count()
        partitions = sorted({r[0] for r in same.where("count = 1").select(partition_col).collect()})
    if partitions:
        changed = contents.where(F.col(partition_col).isin(list(partitions)))
        overwrite_partitions(spark, changed, path, partition_col, partitions, clustered)
    return list(partitions)


def merge_into_table(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    delete_keys: DataFrame | None = None,
    clustered: bool = False,
) -> MergeResult:
    """Upsert `rows` by `keys` into the table at `path` (whole-row replacement).

    Stored rows whose key is in `delete_keys` (default: the keys of `rows`) are removed, then
    `rows` are inserted. Partitions that lose rows are rewritten, those that only gain some get further files, and a
    key may move between partitions. A new table is simply written, `clustered` as in `write_table`.
    """
    keys = list(keys)
    if delete_keys is None:
        delete_keys = rows.select(*keys)
    delete_keys = delete_keys.select(*keys).distinct()
    stored = try_read_table(spark, path)
    if stored is None:
        inserted, days = append_counted(rows, path, partition_col, clustered)
        return MergeResult(inserted, 0, days)

    rows = rows.select(*stored.columns)
    replaced = stored.join(delete_keys, keys, "left_semi")
    # Partition values are calendar dates: the touched set is small and bounded by the calendar.
    lost = {r[0]: r[1] for r in replaced.groupBy(partition_col).count().collect()}
    value = F.col(partition_col)
    loses = F.coalesce(value.isin([v for v in lost if v is not None]), F.lit(None in lost))
    # First, as `rows` may read files that the rewrite removes.
    inserted, days = append_counted(rows.where(~loses), path, partition_col)
    if lost:
        kept = stored.where(loses).join(delete_keys, keys, "left_anti").withColumn("_new", F.lit(False))
        both, seen = kept.unionByName(rows.where(loses).withColumn("_new", F.lit(True))), Observation()
        placed = for_partitioned_write(both, [partition_col]).observe(seen, F.count_if("_new").alias("rows")).drop("_new")
        overwrite_partitions(spark, placed, path, partition_col, list(lost), clustered=True)
        inserted += seen.get.get("rows") or 0
    return MergeResult(inserted, sum(lost.values()), in_order({*lost, *days}))
