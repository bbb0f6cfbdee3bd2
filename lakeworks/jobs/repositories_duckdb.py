"""DuckDB statements that state independently what the repository and profile jobs return."""

from lakeworks.functions.calendar import ISO8601_PATTERN
from lakeworks.jobs.activity_duckdb import FCT_ACTIVITY_EVENTS_SQL

_ISO = ISO8601_PATTERN[1:-1]
_AS_OF = "TIMESTAMP '2025-04-01 00:00:00'"


def _parse(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_ISO}') THEN CAST(try_cast({col} AS TIMESTAMPTZ) AS TIMESTAMP) END"


def _half_up(p: str, q: str, places: int, cast: str = "DOUBLE") -> str:
    scale = 10**places
    units = f"((2 * {scale} * CAST({p} AS HUGEINT) + {q}) // (2 * CAST({q} AS HUGEINT)))"
    if cast == "DOUBLE":
        return f"CASE WHEN {q} <> 0 THEN CAST({units} AS DOUBLE) / {scale} END"
    return f"CASE WHEN {q} <> 0 THEN CAST(CAST({units} AS DECIMAL(38,0)) / {scale} AS {cast}) END"


def _latest(table: str, keys: str) -> str:
    return f"""
SELECT * EXCLUDE (rn, _ingested_at), CAST(_ingested_at AS TIMESTAMP) AS _ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY _ingested_at DESC, _load_id DESC) AS rn
    FROM {table})
WHERE rn = 1
"""


LOAD_USER_REPOS_SQL = f"""
SELECT * FROM ({_latest('user_repos', 'id')})
WHERE name IS NOT NULL AND full_name IS NOT NULL AND created_at IS NOT NULL
  AND stargazers_count BETWEEN 0 AND 1000000 AND forks_count BETWEEN 0 AND 100000
"""

# The login rule without lookahead: alphanumeric runs joined by single hyphens, <= 39 chars.
LOGIN_OK = "(regexp_full_match(login, '[a-zA-Z0-9]+(-[a-zA-Z0-9]+)*') AND length(login) <= 39)"

LOAD_USER_PROFILE_SQL = f"""
SELECT * FROM ({_latest('user_profile', 'id')})
WHERE {LOGIN_OK} AND followers BETWEEN 0 AND 1000000 AND following BETWEEN 0 AND 10000
"""

STG_REPOSITORY_HISTORY_SQL = f"""
SELECT id AS repository_id, name AS repository_name, full_name AS repository_full_name,
       stargazers_count AS stars_count, forks_count, language AS primary_language,
       created_at AS repository_created_at, updated_at AS repository_updated_at, _load_id, _partition_date
FROM ({_latest('user_repos', 'id, _partition_date')})
WHERE id IS NOT NULL AND name IS NOT NULL AND created_at IS NOT NULL
  AND stargazers_count >= 0 AND forks_count >= 0
"""

STG_PROFILE_HISTORY_SQL = f"""
SELECT id AS user_id, login AS username, name AS display_name, followers AS followers_count,
       following AS following_count, public_repos AS public_repos_count,
       created_at AS account_created_at, _load_id, _partition_date
FROM ({_latest('user_profile', 'id, _partition_date')})
WHERE id IS NOT NULL AND login IS NOT NULL AND followers >= 0 AND following >= 0 AND public_repos >= 0
"""

PROFILE_CURRENT_STATE_SQL = f"""
SELECT user_id, username, followers_count, _partition_date FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _partition_date DESC) AS rn
    FROM ({STG_PROFILE_HISTORY_SQL}))
WHERE rn = 1
"""

REPOSITORY_STAR_CHANGES_SQL = f"""
SELECT repository_id, _partition_date, stars_count,
    stars_count - lag(stars_count) OVER w AS stars_change,
    forks_count - lag(forks_count) OVER w AS forks_change
FROM ({STG_REPOSITORY_HISTORY_SQL})
WINDOW w AS (PARTITION BY repository_id ORDER BY _partition_date)
"""

FCT_REPOSITORY_STATS_SQL = f"""
WITH h AS ({STG_REPOSITORY_HISTORY_SQL}),
d AS (SELECT *,
    (epoch_us({_AS_OF}) - epoch_us({_parse('repository_created_at')})) // 86400000000 AS repository_age_days,
    (epoch_us({_AS_OF}) - epoch_us({_parse('repository_updated_at')})) // 86400000000 AS days_since_last_update
    FROM h)
SELECT *, 3 * stars_count + 5 * forks_count AS popularity_score,
    CASE WHEN days_since_last_update <= 30 THEN 1 ELSE 0 END AS is_active_last_30d,
    CASE WHEN days_since_last_update <= 90 THEN 1 ELSE 0 END AS is_active_last_90d,
    coalesce(primary_language, 'Unknown') AS language_category,
    CASE WHEN repository_age_days > 0 THEN stars_count / repository_age_days ELSE 0.0 END AS stars_per_day
FROM d
"""

_LANGUAGE_TOTALS = f"""
WITH s AS ({FCT_REPOSITORY_STATS_SQL}),
a AS (
    SELECT language_category AS primary_language, _partition_date, count(*) AS repository_count,
        sum(stars_count) AS total_stars, sum(forks_count) AS total_forks,
        sum(popularity_score) AS total_popularity_score,
        sum(is_active_last_30d) AS active_repos_last_30d, sum(is_active_last_90d) AS active_repos_last_90d,
        sum(repository_age_days) AS age_sum, count(repository_age_days) AS age_n,
        max(stars_count) AS max_stars_in_language,
        arg_max(repository_name, (stars_count, repository_name)) AS most_starred_repo
    FROM s GROUP BY 1, 2)
SELECT *, sum(repository_count) OVER w AS all_repos, sum(total_stars) OVER w AS all_stars,
       sum(total_forks) OVER w AS all_forks
FROM a WINDOW w AS (PARTITION BY _partition_date)
"""

FCT_REPOSITORY_LANGUAGES_SQL = f"""
SELECT primary_language, _partition_date, repository_count, total_stars, total_forks,
    total_stars / repository_count AS avg_stars_per_repo, total_forks / repository_count AS avg_forks_per_repo,
    total_popularity_score, active_repos_last_30d, active_repos_last_90d,
    CASE WHEN age_n > 0 THEN age_sum / age_n END AS avg_repo_age_days,
    max_stars_in_language, most_starred_repo,
    {_half_up('100 * repository_count', 'all_repos', 2)} AS repo_count_pct,
    {_half_up('100 * total_stars', 'all_stars', 2)} AS star_pct,
    {_half_up('100 * total_forks', 'all_forks', 2)} AS fork_pct,
    CASE WHEN total_forks <> 0 THEN total_stars / total_forks END AS stars_per_fork_ratio
FROM ({_LANGUAGE_TOTALS})
"""

MRT_LANGUAGE_DISTRIBUTION_SQL = f"""
SELECT primary_language, _partition_date, repository_count, total_stars, total_forks,
    {_half_up('total_stars', 'repository_count', 2, 'DECIMAL(10,2)')} AS avg_stars_per_repo,
    {_half_up('total_forks', 'repository_count', 2, 'DECIMAL(10,2)')} AS avg_forks_per_repo,
    {_half_up('age_sum', 'age_n', 1, 'DECIMAL(10,1)')} AS avg_repo_age_days,
    {_half_up('100 * repository_count', 'all_repos', 2, 'DECIMAL(5,2)')} AS repo_count_pct,
    {_half_up('100 * total_stars', 'all_stars', 2, 'DECIMAL(5,2)')} AS star_pct,
    {_half_up('100 * total_forks', 'all_forks', 2, 'DECIMAL(5,2)')} AS fork_pct,
    {_half_up('total_stars', 'total_forks', 2, 'DECIMAL(10,2)')} AS stars_per_fork_ratio,
    active_repos_last_30d,
    {_half_up('100 * active_repos_last_30d', 'repository_count', 2, 'DECIMAL(5,2)')} AS active_repos_pct,
    CAST(row_number() OVER (ORDER BY total_popularity_score DESC, primary_language ASC, _partition_date DESC)
         AS INTEGER) AS popularity_rank
FROM ({_LANGUAGE_TOTALS})
"""

REFRESH_REPOSITORY_MARTS_SQL = f"""
SELECT primary_language, _partition_date, repository_count, popularity_rank
FROM ({MRT_LANGUAGE_DISTRIBUTION_SQL})
"""

# The latest snapshot of the event's repository on or before its date, found event by event.
LANGUAGE_ACTIVITY_WEEKLY_SQL = f"""
WITH history AS (
    SELECT repository_full_name AS name, _partition_date AS day, arg_max(coalesce(primary_language, 'Unknown'), repository_id) AS language
    FROM ({STG_REPOSITORY_HISTORY_SQL}) GROUP BY ALL),
events AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, coalesce(h.language, 'Unknown') AS language, repository_name, actor_username
    FROM (SELECT * FROM ({FCT_ACTIVITY_EVENTS_SQL}) WHERE event_date IS NOT NULL) e
    ASOF LEFT JOIN history h ON e.repository_name = h.name AND e.event_date >= h.day)
SELECT week_start, language, count(*) AS total_events, count(DISTINCT repository_name) AS active_repositories,
    count(DISTINCT actor_username) AS active_contributors, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS event_share
FROM events GROUP BY week_start, language
"""
