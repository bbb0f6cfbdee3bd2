"""Staged intermediate tables, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeworks.session import work_dir


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write `df` under the shared checkpoint folder and read it back.

    This cuts lineage, so a lost executor repeats no earlier step, and it tells Spark the real
    size of the table: joins with it are broadcast only below the session's size limit. The
    folder stays, because the frames returned to callers are lazy and still read it.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
