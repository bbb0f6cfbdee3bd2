"""Repository and profile models: current-state loads, snapshot histories, stats and languages.

Histories keep one snapshot per entity and load date. Language facts aggregate per load date;
shares and ranks are computed on those small aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.calendar import parse_iso8601, timestamp_literal, whole_days_between
from lakeworks.functions.categorize import flag
from lakeworks.functions.numeric import ratio_half_up, safe_ratio
from lakeworks.operators.dedup import latest_per_key

LOAD_ORDER = ["_ingested_at", "_load_id"]

REPO_COLUMNS = [
    "id", "name", "full_name", "stargazers_count", "forks_count", "language", "created_at",
    "updated_at", "_load_id", "_ingested_at", "_partition_date",
]
PROFILE_COLUMNS = [
    "id", "login", "name", "followers", "following", "public_repos", "created_at", "_load_id",
    "_ingested_at", "_partition_date",
]

# Login rule: alphanumerics and single inner hyphens, at most 39 characters (case-sensitive).
LOGIN_PATTERN = r"^[a-zA-Z0-9](?:[a-zA-Z0-9]|-(?=[a-zA-Z0-9])){0,38}$"
STARS_RANGE = (0, 1_000_000)
FORKS_RANGE = (0, 100_000)
FOLLOWERS_RANGE = (0, 1_000_000)
FOLLOWING_RANGE = (0, 10_000)


def _rules(rules: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())


def repo_rule_failures() -> Column:
    stars, forks = F.col("stargazers_count"), F.col("forks_count")
    return _rules(
        [
            ("name_not_null", F.col("name").isNull()),
            ("full_name_not_null", F.col("full_name").isNull()),
            ("created_at_not_null", F.col("created_at").isNull()),
            ("stargazers_count_range", stars.isNull() | ~stars.between(*STARS_RANGE)),
            ("forks_count_range", forks.isNull() | ~forks.between(*FORKS_RANGE)),
        ]
    )


def profile_rule_failures() -> Column:
    login, fol, fing = F.col("login"), F.col("followers"), F.col("following")
    return _rules(
        [
            ("login_pattern", login.isNull() | ~login.rlike(LOGIN_PATTERN)),
            ("followers_range", fol.isNull() | ~fol.between(*FOLLOWERS_RANGE)),
            ("following_range", fing.isNull() | ~fing.between(*FOLLOWING_RANGE)),
        ]
    )


def current_state(raw: DataFrame, failures: Column, columns: list[str]) -> DataFrame:
    """Latest snapshot per id; ids whose latest snapshot breaks a rule are left out."""
    latest = latest_per_key(raw.select(*columns), ["id"], LOAD_ORDER)
    return latest.where(F.size(failures) == 0).select(*columns)


def loaded_repos(raw: DataFrame) -> DataFrame:
    return current_state(raw, repo_rule_failures(), REPO_COLUMNS)


def loaded_profiles(raw: DataFrame) -> DataFrame:
    return current_state(raw, profile_rule_failures(), PROFILE_COLUMNS)


def _per_load_date(raw: DataFrame, columns: list[str]) -> DataFrame:
    return latest_per_key(raw.select(*columns), ["id", "_partition_date"], LOAD_ORDER)


def stg_repository_history(raw: DataFrame) -> DataFrame:
    """One snapshot per repository and load date; required fields present, counts >= 0."""
    snap = _per_load_date(raw, REPO_COLUMNS)
    ok = (
        F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("created_at").isNotNull()
        & (F.col("stargazers_count") >= 0) & (F.col("forks_count") >= 0)
    )
    return snap.where(ok).select(
        F.col("id").alias("repository_id"),
        F.col("name").alias("repository_name"),
        F.col("full_name").alias("repository_full_name"),
        F.col("stargazers_count").alias("stars_count"),
        "forks_count",
        F.col("language").alias("primary_language"),
        F.col("created_at").alias("repository_created_at"),
        F.col("updated_at").alias("repository_updated_at"),
        "_load_id",
        "_partition_date",
    )


def stg_profile_history(raw: DataFrame) -> DataFrame:
    """One snapshot per user and load date with non-negative counts."""
    snap = _per_load_date(raw, PROFILE_COLUMNS)
    ok = (
        F.col("id").isNotNull() & F.col("login").isNotNull() & (F.col("followers") >= 0)
        & (F.col("following") >= 0) & (F.col("public_repos") >= 0)
    )
    return snap.where(ok).select(
        F.col("id").alias("user_id"),
        F.col("login").alias("username"),
        F.col("name").alias("display_name"),
        F.col("followers").alias("followers_count"),
        F.col("following").alias("following_count"),
        F.col("public_repos").alias("public_repos_count"),
        F.col("created_at").alias("account_created_at"),
        "_load_id",
        "_partition_date",
    )


def profile_current_state(history: DataFrame) -> DataFrame:
    """The snapshot of each user's latest load date."""
    return latest_per_key(history, ["user_id"], ["_partition_date"])


def repository_star_changes(history: DataFrame) -> DataFrame:
    """Star and fork change against the repository's previous load-date snapshot.

    Partitioned by repository: a partition holds one row per load date of that repository.
    """
    w = Window.partitionBy("repository_id").orderBy("_partition_date")
    return history.select(
        "repository_id",
        "_partition_date",
        "stars_count",
        (F.col("stars_count") - F.lag("stars_count").over(w)).alias("stars_change"),
        (F.col("forks_count") - F.lag("forks_count").over(w)).alias("forks_change"),
    )


def fct_repository_stats(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Age, recency, popularity, activity flags and stars per day as of `as_of`."""
    ref = timestamp_literal(as_of.replace(tzinfo=None).isoformat())
    age = whole_days_between(parse_iso8601("repository_created_at"), ref)
    since = whole_days_between(parse_iso8601("repository_updated_at"), ref)
    with_days = history.withColumns({"repository_age_days": age, "days_since_last_update": since})
    a, s = F.col("repository_age_days"), F.col("days_since_last_update")
    return with_days.select(
        *history.columns,
        "repository_age_days",
        "days_since_last_update",
        (F.col("stars_count") * 3 + F.col("forks_count") * 5).alias("popularity_score"),
        flag(s <= 30).alias("is_active_last_30d"),
        flag(s <= 90).alias("is_active_last_90d"),
        F.coalesce(F.col("primary_language"), F.lit("Unknown")).alias("language_category"),
        F.when(a > 0, F.col("stars_count") / a).otherwise(F.lit(0.0)).alias("stars_per_day"),
    )


def language_totals(stats: DataFrame) -> DataFrame:
    """Per language and load date sums, with the load date's totals beside them."""
    agg = stats.groupBy(F.col("language_category").alias("primary_language"), "_partition_date").agg(
        F.count(F.lit(1)).alias("repository_count"),
        F.sum("stars_count").alias("total_stars"),
        F.sum("forks_count").alias("total_forks"),
        F.sum("popularity_score").alias("total_popularity_score"),
        F.sum("is_active_last_30d").cast("long").alias("active_repos_last_30d"),
        F.sum("is_active_last_90d").cast("long").alias("active_repos_last_90d"),
        F.sum("repository_age_days").alias("_age_sum"),
        F.count("repository_age_days").alias("_age_n"),
        F.max("stars_count").alias("max_stars_in_language"),
        F.max_by("repository_name", F.struct("stars_count", "repository_name")).alias("most_starred_repo"),
    )
    # Totals per load date over a small aggregate (languages x load dates).
    w = Window.partitionBy("_partition_date")
    return agg.withColumns(
        {
            "_all_repos": F.sum("repository_count").over(w),
            "_all_stars": F.sum("total_stars").over(w),
            "_all_forks": F.sum("total_forks").over(w),
        }
    )


def fct_repository_languages(stats: DataFrame) -> DataFrame:
    t = language_totals(stats)
    return t.select(
        "primary_language", "_partition_date", "repository_count", "total_stars", "total_forks",
        safe_ratio("total_stars", "repository_count").alias("avg_stars_per_repo"),
        safe_ratio("total_forks", "repository_count").alias("avg_forks_per_repo"),
        "total_popularity_score", "active_repos_last_30d", "active_repos_last_90d",
        safe_ratio("_age_sum", "_age_n").alias("avg_repo_age_days"),
        "max_stars_in_language", "most_starred_repo",
        ratio_half_up(F.col("repository_count") * 100, "_all_repos", 2).alias("repo_count_pct"),
        ratio_half_up(F.col("total_stars") * 100, "_all_stars", 2).alias("star_pct"),
        ratio_half_up(F.col("total_forks") * 100, "_all_forks", 2).alias("fork_pct"),
        safe_ratio("total_stars", "total_forks").alias("stars_per_fork_ratio"),
    )


def mrt_language_distribution(stats: DataFrame) -> DataFrame:
    """Language facts in fixed decimals, rounded from exact fractions, with a global rank.

    The rank spans every load date; the window runs on the small language aggregate.
    """
    t = language_totals(stats)
    d102, d101, d52 = (10, 2), (10, 1), (5, 2)
    rank = F.row_number().over(
        Window.orderBy(F.col("total_popularity_score").desc(), F.col("primary_language").asc(), F.col("_partition_date").desc())
    )
    return t.select(
        "primary_language", "_partition_date", "repository_count", "total_stars", "total_forks",
        ratio_half_up("total_stars", "repository_count", 2, d102).alias("avg_stars_per_repo"),
        ratio_half_up("total_forks", "repository_count", 2, d102).alias("avg_forks_per_repo"),
        ratio_half_up("_age_sum", "_age_n", 1, d101).alias("avg_repo_age_days"),
        ratio_half_up(F.col("repository_count") * 100, "_all_repos", 2, d52).alias("repo_count_pct"),
        ratio_half_up(F.col("total_stars") * 100, "_all_stars", 2, d52).alias("star_pct"),
        ratio_half_up(F.col("total_forks") * 100, "_all_forks", 2, d52).alias("fork_pct"),
        ratio_half_up("total_stars", "total_forks", 2, d102).alias("stars_per_fork_ratio"),
        "active_repos_last_30d",
        ratio_half_up(F.col("active_repos_last_30d") * 100, "repository_count", 2, d52).alias("active_repos_pct"),
        rank.cast("int").alias("popularity_rank"),
    )


def event_repo_orphans(fct_events: DataFrame, history: DataFrame) -> DataFrame:
    """Events whose repository name matches no snapshot's full name (exact)."""
    known = history.select(F.col("repository_full_name").alias("repository_name")).distinct()
    return fct_events.where(F.col("repository_name").isNotNull()).join(known, "repository_name", "left_anti").select(
        "event_id", "repository_name"
    )


def language_activity(fct: DataFrame, history: DataFrame) -> DataFrame:
    """Weekly events per language, each event taking the language its repository had on its date.

    Events are counted by repository, date and account first. The latest snapshot up to each date is then found
    on one row per repository and date, so neither all events nor pairs of events and snapshots are sorted.
    """
    counts = fct.where("event_date is not null").groupBy("repository_name", "event_date", "actor_username").agg(
        F.count(F.lit(1)).alias("events")
    )
    snapshots = history.where("repository_full_name is not null").groupBy(
        F.col("repository_full_name").alias("repository_name"), F.col("_partition_date").alias("event_date")
    ).agg(F.max_by(F.struct("primary_language"), "repository_id").alias("snapshot"))
    asked = counts.where("repository_name is not null").select("repository_name", "event_date").distinct()
    dates = asked.join(snapshots, ["repository_name", "event_date"], "full_outer")
    so_far = Window.partitionBy("repository_name").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = dates.select("repository_name", "event_date", F.last("snapshot", ignorenulls=True).over(so_far)["primary_language"].alias("known"))
    weekly = counts.join(known, ["repository_name", "event_date"], "left").groupBy(
        F.trunc("event_date", "week").alias("week_start"), F.coalesce("known", F.lit("Unknown")).alias("language")
    ).agg(
        F.sum("events").alias("total_events"),
        F.count_distinct("repository_name").alias("active_repositories"),
        F.count_distinct("actor_username").alias("active_contributors"),
    )
    of_week = F.sum("total_events").over(Window.partitionBy("week_start"))
    return weekly.withColumn("event_share", F.col("total_events") / of_week)
