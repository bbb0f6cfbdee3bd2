"""Landed raw tables: declared schemas and readers.

Each feed lands as Parquet (`<base>/<table>.parquet`, a file or a folder of files). Readers pass
the declared schema so a scan over many files never infers one, and return the rows exactly as
landed: raw JSON names, repeats and faults included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GLUCOSE_ENTRIES = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("sgv", T.LongType()),
        T.StructField("date", T.LongType()),
        T.StructField("dateString", T.StringType()),
        T.StructField("trend", T.LongType()),
        T.StructField("direction", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("utcOffset", T.LongType()),
        T.StructField("sysTime", T.TimestampType()),
        T.StructField("_load_id", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

USER_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField(
            "actor",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("login", T.StringType())]),
        ),
        T.StructField(
            "repo",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
        ),
        T.StructField("payload", T.StringType()),
        T.StructField("_load_id", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_partition_date", T.DateType()),
    ]
)

USER_REPOS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("stargazers_count", T.LongType()),
        T.StructField("forks_count", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("_load_id", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_partition_date", T.DateType()),
    ]
)

USER_PROFILE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("following", T.LongType()),
        T.StructField("public_repos", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("_load_id", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_partition_date", T.DateType()),
    ]
)

CATALOG_PAGES = T.StructType(
    [
        T.StructField("page_url", T.StringType()),
        T.StructField("resource", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("_partition_date", T.DateType()),
        T.StructField("count", T.LongType()),
        T.StructField("next", T.StringType()),
        T.StructField("previous", T.StringType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])
            ),
        ),
    ]
)

LANDED_SCHEMAS = {
    "glucose_entries": GLUCOSE_ENTRIES,
    "user_events": USER_EVENTS,
    "user_repos": USER_REPOS,
    "user_profile": USER_PROFILE,
    "catalog_pages": CATALOG_PAGES,
}


def landed_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[table]).parquet(landed_path(base, table))
