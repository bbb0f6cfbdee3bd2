"""File-stream loaders built on Structured Streaming.

New landed files are read as a stream with the feed's declared schema; every micro-batch is
handed to an idempotent batch loader through `foreachBatch`, and progress is kept in a checkpoint
folder. No watermark is used: the state that absorbs late corrections and re-deliveries is the
stored table itself, so a correction days later still replaces its row, and a replayed
micro-batch (after a failure between the write and the commit of progress) changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict]:
    """A file stream watches a folder: a landed single file becomes its folder plus a filter."""
    try:
        jvm = spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
            return str(hpath.getParent().toString()), {"pathGlobFilter": hpath.getName()}
    except Exception:
        pass
    return path, {}


def run_file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Process every file landed under `source` that the checkpoint has not seen, then stop.

    `availableNow` runs all pending files in one or more micro-batches and ends, so the same
    call serves scheduled runs and catch-up after an outage.
    """
    folder, options = stream_source(spark, source)
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.load(folder)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
