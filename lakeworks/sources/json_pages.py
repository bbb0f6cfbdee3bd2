"""Landed API response pages (JSON files) to records, keeping arrival order.

Three page shapes occur: a top-level array of records, a single record, and an envelope whose
`results` (or another selector) holds the records. Each file is read whole on an executor,
parsed with `from_json`, and exploded with its position, so every record carries the file it came
from and its index in that file: the arrival order that "first" and "last" deduplication need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_pages(
    spark: SparkSession,
    path: str,
    record_schema: T.StructType,
    shape: str = "array",
    selector: str = "results",
    envelope_fields: T.StructType | None = None,
) -> DataFrame:
    """Records from landed JSON pages with `_source_file` and `_position` columns.

    `shape` is "array", "object" or "envelope". For envelopes, `envelope_fields` names page-level
    fields to keep beside each record (for example the page URL or count).
    """
    pages = spark.read.option("wholetext", "true").text(path).select(
        F.col("value"), F.col("_metadata.file_path").alias("_source_file")
    )
    if shape == "array":
        parsed = pages.select("_source_file", F.from_json("value", T.ArrayType(record_schema)).alias("_records"))
        extra: list = []
    elif shape == "object":
        parsed = pages.select("_source_file", F.array(F.from_json("value", record_schema)).alias("_records"))
        extra = []
    elif shape == "envelope":
        fields = list(envelope_fields.fields) if envelope_fields else []
        env = T.StructType(fields + [T.StructField(selector, T.ArrayType(record_schema))])
        parsed = pages.select("_source_file", F.from_json("value", env).alias("_page")).select(
            "_source_file", *[F.col(f"_page.{f.name}").alias(f.name) for f in fields],
            F.col(f"_page.{selector}").alias("_records"),
        )
        extra = [f.name for f in fields]
    else:
        raise ValueError(f"unknown page shape {shape!r}")
    exploded = parsed.select("_source_file", *extra, F.posexplode_outer("_records").alias("_position", "_record"))
    return exploded.where(F.col("_record").isNotNull()).select(
        "_record.*", *extra, "_source_file", "_position"
    )
