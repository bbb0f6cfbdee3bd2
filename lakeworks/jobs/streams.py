"""Streaming loads of landed readings and events; each public job takes (spark, base).

The micro-batch functions are the same batch loaders the daily jobs use, so a stream and a
batch load of the same files store the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.jobs.activity import load_event_batch
from lakeworks.jobs.glucose import load_reading_batch
from lakeworks.operators.loading import content_hash
from lakeworks.plans import activity as a
from lakeworks.plans import glucose as g
from lakeworks.session import use_utc, work_dir
from lakeworks.sources.landed import GLUCOSE_ENTRIES, USER_EVENTS, landed_path
from lakeworks.sources.tables import read_table
from lakeworks.streaming.file_streams import run_file_stream, stream_source


def stream_readings(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, **kw) -> None:
    """Upsert newly landed reading files into the raw readings table, micro-batch by micro-batch."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        load_reading_batch(batch.sparkSession, batch, table, quarantine, run_id=f"stream-{batch_id}")

    run_file_stream(spark, source, GLUCOSE_ENTRIES, upsert, checkpoint, **kw)


def stream_events(spark: SparkSession, source: str, table: str, checkpoint: str, **kw) -> None:
    """Append newly landed event files, skipping content any earlier poll already delivered."""

    def append(batch: DataFrame, batch_id: int) -> None:
        load_event_batch(batch.sparkSession, batch, table, run_id=f"stream-{batch_id}")

    run_file_stream(spark, source, USER_EVENTS, append, checkpoint, **kw)


def stream_events_bounded_lateness(
    spark: SparkSession, source: str, table: str, checkpoint: str, lateness: str = "7 days", **kw
) -> None:
    """Append landed events when re-deliveries are known to arrive within `lateness`.

    Content repeats are dropped by Structured Streaming state (`dropDuplicatesWithinWatermark`
    on the content hash, watermarked on the load time), so no stored rows are read; the state
    is bounded by the lateness. The file sink plus checkpoint make each micro-batch land
    exactly once. Use `stream_events` when lateness is unbounded.
    """
    folder, options = stream_source(spark, source)
    reader = spark.readStream.schema(USER_EVENTS).format("parquet").options(**options)
    if kw.get("max_files_per_trigger"):
        reader = reader.option("maxFilesPerTrigger", str(kw["max_files_per_trigger"]))
    flat = a.flatten_events(reader.load(folder)).withColumn("_record_id", content_hash(a.FLAT_EVENT_CONTENT))
    deduped = flat.withWatermark("_ingested_at", lateness).dropDuplicatesWithinWatermark(["_record_id"])
    query = (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("_partition_date")
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()


def stream_glucose_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed reading files into a new raw table and return its final rows."""
    use_utc(spark)
    root = work_dir(spark, "stream_glucose_upsert")
    table = f"{root}/raw/glucose_entries"
    stream_readings(
        spark, landed_path(base, "glucose_entries"), table, f"{root}/quarantine/glucose_entries", f"{root}/_checkpoint"
    )
    return read_table(spark, table).select(*g.LOADED_COLUMNS)


def stream_user_events_append(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed event files into a new raw events table and return its final rows."""
    use_utc(spark)
    root = work_dir(spark, "stream_user_events_append")
    table = f"{root}/raw/user_events"
    stream_events(spark, landed_path(base, "user_events"), table, f"{root}/_checkpoint")
    return read_table(spark, table).select(*a.EVENT_COLUMNS)
