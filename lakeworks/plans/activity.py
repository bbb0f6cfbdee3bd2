"""Developer-activity models: event load, staging, facts, daily metrics, heat map and overview.

Daily and overview windows run on per-day aggregates (one row per day), never on raw events.
Distinct counts are planned by Spark as partial aggregations on (group, value), so a busy
repository or bot account does not concentrate work in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.calendar import day_name, iso_week, iso_weekday, parse_iso8601, timestamp_literal, utc_date
from lakeworks.functions.categorize import bucket_thresholds, flag, map_categories
from lakeworks.functions.numeric import ratio_half_up, safe_ratio
from lakeworks.operators.dedup import first_per_key, latest_per_key
from lakeworks.operators.loading import content_hash, flatten_records
from lakeworks.operators.quality import aggregate_consistency, rowcount_parity

# Business content of an event (flattened); lineage columns are not content.
FLAT_EVENT_CONTENT = ["id", "type", "created_at", "actor__id", "actor__login", "repo__id", "repo__name", "payload"]
LOAD_ORDER = ["_ingested_at", "_load_id"]
EVENT_COLUMNS = FLAT_EVENT_CONTENT + ["_load_id", "_ingested_at", "_partition_date"]
#: What the event models read of a loaded event.
MODEL_COLUMNS = [c for c in EVENT_COLUMNS if c != "payload"]

# Event types by category (exact, case-sensitive); anything else is `other`.
EVENT_CATEGORIES = {
    "code_contribution": ["PushEvent", "CreateEvent", "DeleteEvent"],
    "collaboration": [
        "PullRequestEvent", "PullRequestReviewEvent", "PullRequestReviewCommentEvent",
        "IssuesEvent", "IssueCommentEvent",
    ],
    "social": ["WatchEvent", "ForkEvent", "ReleaseEvent"],
    "documentation": ["GollumEvent", "CommitCommentEvent"],
}

# One 0/1 flag per main event type.
EVENT_FLAGS = {
    "is_push": "PushEvent",
    "is_pull_request": "PullRequestEvent",
    "is_issue": "IssuesEvent",
    "is_watch": "WatchEvent",
    "is_fork": "ForkEvent",
    "is_create": "CreateEvent",
}


def flatten_events(raw: DataFrame) -> DataFrame:
    """Nested actor and repo become actor__id, actor__login, repo__id, repo__name."""
    return flatten_records(raw).select(*EVENT_COLUMNS)


def loaded_events(raw: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Rows the append-only event load keeps: one per distinct content, first load's lineage.

    Name only the `columns` needed: what is not named, such as long payloads, is hashed but not shuffled.
    """
    flat = flatten_events(raw).withColumn("_record_id", content_hash(FLAT_EVENT_CONTENT))
    return first_per_key(flat.select("_record_id", *columns), ["_record_id"], LOAD_ORDER).select(*columns)


def stg_activity_events(events: DataFrame) -> DataFrame:
    """Events with id, type and created_at present; per id the row of the latest load."""
    present = events.where(F.col("id").isNotNull() & F.col("type").isNotNull() & F.col("created_at").isNotNull())
    # Other content only makes the choice between rows of one load repeatable.
    content = ["type", "created_at", "actor__login", "repo__name"]
    kept = present.select("id", *content, *LOAD_ORDER, "_partition_date")
    latest = latest_per_key(kept, ["id"], LOAD_ORDER + content)
    return latest.select(
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("created_at").alias("event_timestamp"),
        F.col("actor__login").alias("actor_username"),
        F.col("repo__name").alias("repository_name"),
        "_load_id",
        "_partition_date",
    )


def fct_activity_events(stg: DataFrame) -> DataFrame:
    """Parsed UTC time, calendar parts, category and one flag per main event type."""
    parsed = stg.withColumn("_ts", parse_iso8601("event_timestamp"))
    ts, t = F.col("_ts"), F.col("event_type")
    return parsed.select(
        "event_id",
        "event_type",
        ts.alias("event_timestamp"),
        "actor_username",
        "repository_name",
        utc_date(ts).alias("event_date"),
        F.hour(ts).cast("int").alias("hour_of_day"),
        iso_weekday(ts).alias("day_of_week"),
        day_name(ts).alias("day_name"),
        iso_week(ts).alias("week_of_year"),
        map_categories(t, EVENT_CATEGORIES, "other").alias("event_category"),
        *[flag(t == value).alias(name) for name, value in EVENT_FLAGS.items()],
        "_partition_date",
    )


def _type_and_category_counts() -> list[Column]:
    return [
        F.sum("is_push").cast("long").alias("push_events"),
        F.sum("is_pull_request").cast("long").alias("pr_events"),
        F.sum("is_issue").cast("long").alias("issue_events"),
        F.sum("is_watch").cast("long").alias("watch_events"),
        F.sum("is_fork").cast("long").alias("fork_events"),
    ]


def _category_count(name: str) -> Column:
    return F.count_if(F.col("event_category") == name).alias(f"{name}_events")


def fct_daily_activity_metrics(fct: DataFrame) -> DataFrame:
    """Daily counts by event date; most_active_repo is the greatest name among push events."""
    repo = F.col("repository_name")
    daily = fct.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.max("_partition_date").alias("_partition_date"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct(repo).alias("unique_repos_count"),
        F.count_distinct("actor_username").alias("unique_contributors_count"),
        *_type_and_category_counts(),
        F.sum("is_create").cast("long").alias("create_events"),
        _category_count("code_contribution"),
        _category_count("collaboration"),
        _category_count("social"),
        _category_count("documentation"),
        F.max(F.when(F.col("is_push") == 1, repo)).alias("_push_repo"),
        F.max(repo).alias("_any_repo"),
    )
    d = F.col("event_date")
    return daily.select(
        d.alias("activity_date"),
        "_partition_date",
        day_name(d).alias("day_name"),
        iso_weekday(d).alias("day_of_week"),
        iso_week(d).alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        "total_events", "unique_repos_count", "unique_contributors_count", "push_events",
        "pr_events", "issue_events", "watch_events", "fork_events", "create_events",
        "code_contribution_events", "collaboration_events", "social_events", "documentation_events",
        safe_ratio("total_events", "unique_repos_count").alias("events_per_repo"),
        F.coalesce("_push_repo", "_any_repo").alias("most_active_repo"),
    )


def mrt_contribution_patterns(fct: DataFrame, anchor: dt.date, days: int = 90) -> DataFrame:
    """Hour x weekday heat map per load date over [anchor - days, anchor + 1 day)."""
    start = dt.datetime.combine(anchor - dt.timedelta(days=days), dt.time()).isoformat()
    end = dt.datetime.combine(anchor + dt.timedelta(days=1), dt.time()).isoformat()
    ts = F.col("event_timestamp")
    recent = fct.where((ts >= timestamp_literal(start)) & (ts < timestamp_literal(end)))
    cells = recent.groupBy("hour_of_day", "day_of_week", "day_name", "_partition_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("event_date").alias("days_with_activity"),
        F.count_distinct("repository_name").alias("unique_repos"),
        *_type_and_category_counts(),
        _category_count("code_contribution"),
        _category_count("collaboration"),
        _category_count("social"),
    )
    # The heat map has at most 24 x 7 cells per load date: a global window over it is cheap.
    busiest = F.max("total_events").over(Window.partitionBy())
    return cells.select(
        "*",
        safe_ratio("total_events", "days_with_activity").alias("avg_events_per_day"),
        ratio_half_up(F.col("total_events") * 100, busiest, 1).alias("intensity_score"),
    )


def busiest_repository_daily(fct: DataFrame) -> DataFrame:
    """Per event date, the repository with the most events (ties to the greatest name).

    Counts per (date, repository) are combined map-side, so one very busy repository does not
    concentrate rows in one task; the pick per date runs on those counts.
    """
    per_repo = (
        fct.where(F.col("event_date").isNotNull() & F.col("repository_name").isNotNull())
        .groupBy("event_date", "repository_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return per_repo.groupBy(F.col("event_date").alias("activity_date")).agg(
        F.max_by("repository_name", F.struct("events", "repository_name")).alias("repository_name"),
        F.max("events").alias("repository_events"),
        F.sum("events").alias("total_events_with_repository"),
    )


def activity_level(total: Column) -> Column:
    return bucket_thresholds(
        total,
        [(total >= 20, "very_active"), (total >= 10, "active"), (total >= 5, "moderate"), (total > 0, "light")],
        "inactive",
    )


def mrt_activity_overview(daily: DataFrame, anchor: dt.date, days: int = 90) -> DataFrame:
    """Rolling 7-row means, day-over-day changes, streak and level over [anchor - days, anchor].

    The streak counts rows since the last zero-event row; days without events have no row, so
    missing days do not break it (see `activity_streaks_calendar` for calendar streaks).
    """
    d = daily.where(F.col("activity_date").between(F.lit(anchor - dt.timedelta(days=days)), F.lit(anchor)))
    w = Window.orderBy("activity_date")
    roll = w.rowsBetween(-6, 0)
    zero = F.when(F.col("total_events") == 0, 1).otherwise(0)
    d = d.withColumn("_grp", F.sum(zero).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    position = F.row_number().over(Window.partitionBy("_grp").orderBy("activity_date"))
    total = F.col("total_events")
    return d.select(
        "activity_date", "day_name", "week_of_year", "month", "year", "total_events",
        "unique_repos_count", "push_events", "pr_events", "issue_events", "watch_events",
        "fork_events", "code_contribution_events", "collaboration_events", "social_events",
        "events_per_repo",
        F.avg("total_events").over(roll).alias("total_events_7d_avg"),
        F.avg("push_events").over(roll).alias("push_events_7d_avg"),
        F.avg("unique_repos_count").over(roll).alias("unique_repos_7d_avg"),
        (total - F.lag(total).over(w)).alias("total_events_change_from_prev_day"),
        (F.col("push_events") - F.lag("push_events").over(w)).alias("push_events_change_from_prev_day"),
        F.when(total == 0, F.lit(0)).otherwise(position).cast("long").alias("streak_length"),
        activity_level(total).alias("activity_level"),
    )


def activity_streaks_calendar(daily: DataFrame) -> DataFrame:
    """Consecutive calendar days with events; a day without events breaks the streak."""
    active = daily.where(F.col("total_events") > 0).select("activity_date", "total_events")
    island = F.date_sub("activity_date", F.row_number().over(Window.orderBy("activity_date")).cast("int"))
    with_island = active.withColumn("_island", island)
    return with_island.select(
        "activity_date",
        "total_events",
        F.row_number().over(Window.partitionBy("_island").orderBy("activity_date")).cast("long").alias("streak_length"),
    )


def event_rowcount_parity(stg: DataFrame, fct: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Per load date: staged and fact row counts; passes when |source - target| <= tol * source."""
    return rowcount_parity(stg, fct, "_partition_date", tolerance)


def daily_activity_consistency(daily: DataFrame, fct: DataFrame) -> DataFrame:
    """Stored daily totals against a recount of the event facts per event date."""
    return aggregate_consistency(
        daily, "activity_date", "total_events", fct, "event_date", F.count(F.lit(1)), key="activity_date"
    )


def contributor_activity(fct: DataFrame) -> DataFrame:
    """Events by category per contributor and load date, and the share of bots among that date's accounts.

    A bot's name ends in `[bot]`. Events without a name are one group and no account.
    """
    categories = [*EVENT_CATEGORIES, "other"]
    people = fct.groupBy("actor_username", "_partition_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        *[F.count_if(F.col("event_category") == c).alias(f"{c}_events") for c in categories],
    )
    people = people.withColumn("is_bot", F.col("actor_username").endswith("[bot]"))
    shares = people.groupBy("_partition_date").agg(F.avg(F.col("is_bot").cast("int")).alias("bot_account_share"))
    return people.join(shares, "_partition_date").select(
        "actor_username", "_partition_date", "is_bot", "total_events", *[f"{c}_events" for c in categories], "bot_account_share"
    )


def contributor_retention(fct: DataFrame) -> DataFrame:
    """How many accounts of each starting week are active again in later weeks.

    Each account is reduced to the set of its active weeks before anything is shuffled, so busy accounts cost no more than others.
    """
    week = F.trunc("event_date", "week")
    accounts = fct.where("event_date is not null and actor_username is not null").groupBy("actor_username").agg(
        F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks")
    )
    active = accounts.select("cohort_week", F.explode("weeks").alias("week")).groupBy(
        "cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since_start")
    ).agg(F.count(F.lit(1)).alias("active_contributors"))
    # Every account is active in its first week, so that week's count is the size of the cohort.
    size = F.max(F.when(F.col("weeks_since_start") == 0, F.col("active_contributors"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_since_start", "cohort_size", "active_contributors",
        (F.col("active_contributors") / F.col("cohort_size")).alias("retention_share"),
    )
