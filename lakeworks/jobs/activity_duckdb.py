"""DuckDB statements that state independently what the activity jobs return (views in UTC)."""

from lakeworks.functions.calendar import ISO8601_PATTERN

_ISO = ISO8601_PATTERN[1:-1]


def _parse(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_ISO}') THEN CAST(try_cast({col} AS TIMESTAMPTZ) AS TIMESTAMP) END"


FLAT_EVENTS_SQL = """
SELECT id, type, created_at, actor.id AS actor__id, actor.login AS actor__login,
       repo.id AS repo__id, repo.name AS repo__name, payload, _load_id,
       CAST(_ingested_at AS TIMESTAMP) AS _ingested_at, _partition_date
FROM user_events
"""

# One row per distinct business content, lineage of its first load.
LOADED_EVENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id, type, created_at, actor__id, actor__login, repo__id, repo__name, payload
        ORDER BY _ingested_at, _load_id) AS rn
    FROM ({FLAT_EVENTS_SQL}))
WHERE rn = 1
"""

def _stg_of(loaded: str) -> str:
    return f"""
SELECT id AS event_id, type AS event_type, created_at AS event_timestamp,
       actor__login AS actor_username, repo__name AS repository_name, _load_id, _partition_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _load_id DESC,
        type DESC NULLS LAST, created_at DESC NULLS LAST, actor__login DESC NULLS LAST,
        repo__name DESC NULLS LAST, payload DESC NULLS LAST) AS rn
    FROM ({loaded})
    WHERE id IS NOT NULL AND type IS NOT NULL AND created_at IS NOT NULL)
WHERE rn = 1
"""


def _fct_of(stg: str) -> str:
    return f"""
WITH s AS ({stg}),
t AS (SELECT *, {_parse('event_timestamp')} AS ts FROM s)
SELECT event_id, event_type, ts AS event_timestamp, actor_username, repository_name,
    CAST(ts AS DATE) AS event_date, CAST(hour(ts) AS INTEGER) AS hour_of_day,
    CAST(isodow(ts) AS INTEGER) AS day_of_week, dayname(ts) AS day_name,
    CAST(week(ts) AS INTEGER) AS week_of_year,
    CASE WHEN event_type IN ('PushEvent','CreateEvent','DeleteEvent') THEN 'code_contribution'
         WHEN event_type IN ('PullRequestEvent','PullRequestReviewEvent','PullRequestReviewCommentEvent',
                             'IssuesEvent','IssueCommentEvent') THEN 'collaboration'
         WHEN event_type IN ('WatchEvent','ForkEvent','ReleaseEvent') THEN 'social'
         WHEN event_type IN ('GollumEvent','CommitCommentEvent') THEN 'documentation'
         ELSE 'other' END AS event_category,
    CAST(event_type = 'PushEvent' AS INTEGER) AS is_push,
    CAST(event_type = 'PullRequestEvent' AS INTEGER) AS is_pull_request,
    CAST(event_type = 'IssuesEvent' AS INTEGER) AS is_issue,
    CAST(event_type = 'WatchEvent' AS INTEGER) AS is_watch,
    CAST(event_type = 'ForkEvent' AS INTEGER) AS is_fork,
    CAST(event_type = 'CreateEvent' AS INTEGER) AS is_create,
    _partition_date
FROM t
"""


STG_ACTIVITY_EVENTS_SQL = _stg_of(LOADED_EVENTS_SQL)
FCT_ACTIVITY_EVENTS_SQL = _fct_of(STG_ACTIVITY_EVENTS_SQL)

FCT_DAILY_ACTIVITY_METRICS_SQL = f"""
WITH f AS ({FCT_ACTIVITY_EVENTS_SQL})
SELECT event_date AS activity_date, max(_partition_date) AS _partition_date,
    dayname(event_date) AS day_name, CAST(isodow(event_date) AS INTEGER) AS day_of_week,
    CAST(week(event_date) AS INTEGER) AS week_of_year, CAST(month(event_date) AS INTEGER) AS month,
    CAST(year(event_date) AS INTEGER) AS year, count(*) AS total_events,
    count(DISTINCT repository_name) AS unique_repos_count,
    count(DISTINCT actor_username) AS unique_contributors_count,
    sum(is_push) AS push_events, sum(is_pull_request) AS pr_events, sum(is_issue) AS issue_events,
    sum(is_watch) AS watch_events, sum(is_fork) AS fork_events, sum(is_create) AS create_events,
    count(*) FILTER (WHERE event_category = 'code_contribution') AS code_contribution_events,
    count(*) FILTER (WHERE event_category = 'collaboration') AS collaboration_events,
    count(*) FILTER (WHERE event_category = 'social') AS social_events,
    count(*) FILTER (WHERE event_category = 'documentation') AS documentation_events,
    CASE WHEN count(DISTINCT repository_name) > 0 THEN count(*) / count(DISTINCT repository_name) END
        AS events_per_repo,
    coalesce(max(repository_name) FILTER (WHERE is_push = 1), max(repository_name)) AS most_active_repo
FROM f WHERE event_date IS NOT NULL GROUP BY event_date
"""

MRT_CONTRIBUTION_PATTERNS_SQL = f"""
WITH f AS ({FCT_ACTIVITY_EVENTS_SQL}),
cells AS (
    SELECT hour_of_day, day_of_week, day_name, _partition_date, count(*) AS total_events,
        count(DISTINCT event_date) AS days_with_activity, count(DISTINCT repository_name) AS unique_repos,
        sum(is_push) AS push_events, sum(is_pull_request) AS pr_events, sum(is_issue) AS issue_events,
        sum(is_watch) AS watch_events, sum(is_fork) AS fork_events,
        count(*) FILTER (WHERE event_category = 'code_contribution') AS code_contribution_events,
        count(*) FILTER (WHERE event_category = 'collaboration') AS collaboration_events,
        count(*) FILTER (WHERE event_category = 'social') AS social_events
    FROM f WHERE event_timestamp >= TIMESTAMP '2024-12-31 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
    GROUP BY ALL
)
SELECT *, total_events / days_with_activity AS avg_events_per_day,
    CAST((2 * 10 * 100 * CAST(total_events AS HUGEINT) + max(total_events) OVER ())
         // (2 * max(total_events) OVER ()) AS DOUBLE) / 10 AS intensity_score
FROM cells
"""

MRT_ACTIVITY_OVERVIEW_SQL = f"""
WITH d AS (SELECT * FROM ({FCT_DAILY_ACTIVITY_METRICS_SQL})
           WHERE activity_date BETWEEN DATE '2025-03-31' - INTERVAL 90 DAY AND DATE '2025-03-31'),
g AS (SELECT *, sum(CASE WHEN total_events = 0 THEN 1 ELSE 0 END) OVER (ORDER BY activity_date
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM d)
SELECT activity_date, day_name, week_of_year, month, year, total_events, unique_repos_count,
    push_events, pr_events, issue_events, watch_events, fork_events, code_contribution_events,
    collaboration_events, social_events, events_per_repo,
    avg(total_events) OVER w7 AS total_events_7d_avg,
    avg(push_events) OVER w7 AS push_events_7d_avg,
    avg(unique_repos_count) OVER w7 AS unique_repos_7d_avg,
    total_events - lag(total_events) OVER (ORDER BY activity_date) AS total_events_change_from_prev_day,
    push_events - lag(push_events) OVER (ORDER BY activity_date) AS push_events_change_from_prev_day,
    CASE WHEN total_events = 0 THEN 0
         ELSE row_number() OVER (PARTITION BY grp ORDER BY activity_date) END AS streak_length,
    CASE WHEN total_events >= 20 THEN 'very_active' WHEN total_events >= 10 THEN 'active'
         WHEN total_events >= 5 THEN 'moderate' WHEN total_events > 0 THEN 'light'
         ELSE 'inactive' END AS activity_level
FROM g
WINDOW w7 AS (ORDER BY activity_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

ACTIVITY_STREAKS_CALENDAR_SQL = f"""
WITH d AS (SELECT activity_date, total_events FROM ({FCT_DAILY_ACTIVITY_METRICS_SQL}) WHERE total_events > 0),
i AS (SELECT *, activity_date - CAST(row_number() OVER (ORDER BY activity_date) AS INTEGER) AS island FROM d)
SELECT activity_date, total_events,
       row_number() OVER (PARTITION BY island ORDER BY activity_date) AS streak_length
FROM i
"""

CHECK_EVENT_ROWCOUNT_PARITY_SQL = f"""
WITH s AS (SELECT _partition_date, count(*) AS c FROM ({STG_ACTIVITY_EVENTS_SQL}) GROUP BY 1),
f AS (SELECT _partition_date, count(*) AS c FROM ({FCT_ACTIVITY_EVENTS_SQL}) GROUP BY 1)
SELECT coalesce(s._partition_date, f._partition_date) AS _partition_date,
       coalesce(s.c, 0) AS source_count, coalesce(f.c, 0) AS target_count,
       abs(coalesce(s.c, 0) - coalesce(f.c, 0)) <= 0 AS passed
FROM s FULL OUTER JOIN f ON s._partition_date = f._partition_date
"""

CHECK_DAILY_ACTIVITY_CONSISTENCY_SQL = f"""
WITH d AS (SELECT activity_date, total_events FROM ({FCT_DAILY_ACTIVITY_METRICS_SQL})),
f AS (SELECT event_date, count(*) AS c FROM ({FCT_ACTIVITY_EVENTS_SQL}) WHERE event_date IS NOT NULL GROUP BY 1)
SELECT coalesce(d.activity_date, f.event_date) AS activity_date, d.total_events AS stored_total,
       f.c AS recomputed_total,
       coalesce(d.total_events IS NOT NULL AND f.c IS NOT NULL AND d.total_events = f.c, false) AS passed
FROM d FULL OUTER JOIN f ON d.activity_date = f.event_date
"""

_BEFORE = _fct_of(_stg_of(f"SELECT * FROM ({LOADED_EVENTS_SQL}) WHERE _partition_date < DATE '2025-03-10'"))
_TODAY = _fct_of(_stg_of(f"SELECT * FROM ({LOADED_EVENTS_SQL}) WHERE _partition_date = DATE '2025-03-10'"))

INCREMENTAL_ACTIVITY_PARTITION_SQL = f"""
WITH before AS ({_BEFORE}), today AS ({_TODAY})
SELECT event_id, event_type, event_date, event_category, _partition_date FROM today
UNION ALL
SELECT event_id, event_type, event_date, event_category, _partition_date FROM before
WHERE event_id NOT IN (SELECT event_id FROM today)
"""

FLATTEN_EVENT_RECORDS_SQL = FLAT_EVENTS_SQL
LOAD_USER_EVENTS_SQL = LOADED_EVENTS_SQL

APPEND_ALL_EVENTS_SQL = "SELECT _load_id, count(*) AS rows_inserted FROM user_events GROUP BY _load_id"

EVOLVE_SCHEMA_APPEND_SQL = """
SELECT id, _load_id, CASE WHEN _partition_date >= DATE '2025-02-01' THEN payload END AS payload
FROM user_events
"""

BUSIEST_REPOSITORY_DAILY_SQL = f"""
WITH c AS (
    SELECT event_date, repository_name, count(*) AS events FROM ({FCT_ACTIVITY_EVENTS_SQL})
    WHERE event_date IS NOT NULL AND repository_name IS NOT NULL GROUP BY 1, 2
)
SELECT event_date AS activity_date, arg_max(repository_name, (events, repository_name)) AS repository_name,
       max(events) AS repository_events, sum(events) AS total_events_with_repository
FROM c GROUP BY 1
"""

CONTRIBUTOR_RETENTION_WEEKLY_SQL = f"""
WITH active AS (
    SELECT DISTINCT actor_username, CAST(date_trunc('week', event_date) AS DATE) AS week
    FROM ({FCT_ACTIVITY_EVENTS_SQL}) WHERE event_date IS NOT NULL AND actor_username IS NOT NULL),
firsts AS (SELECT actor_username, min(week) AS cohort_week FROM active GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since_start, cohort_size,
    count(*) AS active_contributors, count(*) / cohort_size AS retention_share
FROM active JOIN firsts USING (actor_username) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
