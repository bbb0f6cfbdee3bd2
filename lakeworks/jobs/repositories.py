"""Repository and profile jobs over the landed snapshots; each takes (spark, base)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeworks.jobs.loading import LoadResult, load_latest_wins, new_run_id
from lakeworks.plans import activity as a
from lakeworks.plans import repositories as r
from lakeworks.session import use_utc, work_dir
from lakeworks.sources.landed import read_landed
from lakeworks.sources.tables import read_table

# The instant repository ages and recency are measured at.
AS_OF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def _repos(spark, base):
    use_utc(spark)
    return read_landed(spark, base, "user_repos")


def _profiles(spark, base):
    use_utc(spark)
    return read_landed(spark, base, "user_profile")


def _history(spark, base):
    return r.stg_repository_history(_repos(spark, base))


def _stats(spark, base):
    return r.fct_repository_stats(_history(spark, base), AS_OF)


def load_snapshot_batch(
    spark: SparkSession, raw_batch: DataFrame, table: str, quarantine: str, kind: str, run_id: str | None = None
) -> LoadResult:
    """Merge a batch of repository (`kind='repos'`) or profile snapshots into current state."""
    columns, failures = (
        (r.REPO_COLUMNS, r.repo_rule_failures) if kind == "repos" else (r.PROFILE_COLUMNS, r.profile_rule_failures)
    )
    content = [c for c in columns if not c.startswith("_")]
    return load_latest_wins(
        spark,
        raw_batch.select(*columns),
        table=table,
        quarantine=quarantine,
        keys=["id"],
        order=r.LOAD_ORDER,
        failures=failures,
        partition_col="_partition_date",
        output_columns=columns,
        content_columns=content,
        run_id=run_id,
    )


def _load(spark, base, table_name, kind, raw):
    root = work_dir(spark, f"load_{table_name}")
    table = f"{root}/raw/{table_name}"
    load_snapshot_batch(spark, raw, table, f"{root}/quarantine/{table_name}", kind, new_run_id())
    cols = r.REPO_COLUMNS if kind == "repos" else r.PROFILE_COLUMNS
    return read_table(spark, table).select(*cols)


def load_user_repos(spark: SparkSession, base: str) -> DataFrame:
    return _load(spark, base, "user_repos", "repos", _repos(spark, base))


def load_user_profile(spark: SparkSession, base: str) -> DataFrame:
    return _load(spark, base, "user_profile", "profile", _profiles(spark, base))


def stg_repository_history(spark, base):
    return _history(spark, base)


def stg_profile_history(spark, base):
    return r.stg_profile_history(_profiles(spark, base))


def profile_current_state(spark, base):
    return r.profile_current_state(r.stg_profile_history(_profiles(spark, base))).select(
        "user_id", "username", "followers_count", "_partition_date"
    )


def repository_star_changes(spark, base):
    return r.repository_star_changes(_history(spark, base))


def fct_repository_stats(spark, base):
    return _stats(spark, base)


def fct_repository_languages(spark, base):
    return r.fct_repository_languages(_stats(spark, base))


def mrt_language_distribution(spark, base):
    return r.mrt_language_distribution(_stats(spark, base))


def _events(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return a.fct_activity_events(a.stg_activity_events(a.loaded_events(read_landed(spark, base, "user_events"), a.MODEL_COLUMNS)))


def check_event_repo_relationships(spark: SparkSession, base: str) -> DataFrame:
    return r.event_repo_orphans(_events(spark, base), _history(spark, base))


def language_activity_weekly(spark: SparkSession, base: str) -> DataFrame:
    return r.language_activity(_events(spark, base), _history(spark, base))
