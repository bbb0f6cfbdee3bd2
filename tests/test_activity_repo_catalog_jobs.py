"""Activity, repository and catalog jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from lake_compare import assert_same_rows, data_dir
from lakeworks.jobs import activity as A
from lakeworks.jobs import activity_duckdb as AS
from lakeworks.jobs import catalog as C
from lakeworks.jobs import catalog_duckdb as CS
from lakeworks.jobs import pipelines as P
from lakeworks.jobs import repositories as R
from lakeworks.jobs import repositories_duckdb as RS

SCALES = ["sf0.001", "odd"]

CASES = [
    (A.flatten_event_records, AS.FLATTEN_EVENT_RECORDS_SQL),
    (A.load_user_events, AS.LOAD_USER_EVENTS_SQL),
    (A.stg_activity_events, AS.STG_ACTIVITY_EVENTS_SQL),
    (A.fct_activity_events, AS.FCT_ACTIVITY_EVENTS_SQL),
    (A.fct_daily_activity_metrics, AS.FCT_DAILY_ACTIVITY_METRICS_SQL),
    (A.mrt_contribution_patterns, AS.MRT_CONTRIBUTION_PATTERNS_SQL),
    (A.mrt_activity_overview, AS.MRT_ACTIVITY_OVERVIEW_SQL),
    (A.activity_streaks_calendar, AS.ACTIVITY_STREAKS_CALENDAR_SQL),
    (A.check_event_rowcount_parity, AS.CHECK_EVENT_ROWCOUNT_PARITY_SQL),
    (A.check_daily_activity_consistency, AS.CHECK_DAILY_ACTIVITY_CONSISTENCY_SQL),
    (A.incremental_activity_partition, AS.INCREMENTAL_ACTIVITY_PARTITION_SQL),
    (A.append_all_events, AS.APPEND_ALL_EVENTS_SQL),
    (A.evolve_schema_append, AS.EVOLVE_SCHEMA_APPEND_SQL),
    (A.busiest_repository_daily, AS.BUSIEST_REPOSITORY_DAILY_SQL),
    (R.load_user_repos, RS.LOAD_USER_REPOS_SQL),
    (R.load_user_profile, RS.LOAD_USER_PROFILE_SQL),
    (R.stg_repository_history, RS.STG_REPOSITORY_HISTORY_SQL),
    (R.stg_profile_history, RS.STG_PROFILE_HISTORY_SQL),
    (R.profile_current_state, RS.PROFILE_CURRENT_STATE_SQL),
    (R.repository_star_changes, RS.REPOSITORY_STAR_CHANGES_SQL),
    (R.fct_repository_stats, RS.FCT_REPOSITORY_STATS_SQL),
    (R.fct_repository_languages, RS.FCT_REPOSITORY_LANGUAGES_SQL),
    (R.mrt_language_distribution, RS.MRT_LANGUAGE_DISTRIBUTION_SQL),
    (P.refresh_repository_marts, RS.REFRESH_REPOSITORY_MARTS_SQL),
    (C.load_catalog_lists, CS.LOAD_CATALOG_LISTS_SQL),
    (C.stg_creatures, CS.STG_CREATURES_SQL),
    (C.stg_creature_types, CS.STG_CREATURE_TYPES_SQL),
    (C.stg_creature_abilities, CS.STG_CREATURE_ABILITIES_SQL),
    (C.dim_creatures, CS.DIM_CREATURES_SQL),
    (C.dim_creature_types, CS.DIM_CREATURE_TYPES_SQL),
    (C.fct_creatures_by_generation, CS.FCT_CREATURES_BY_GENERATION_SQL),
    (C.refresh_catalog_dimensions, CS.REFRESH_CATALOG_DIMENSIONS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), scale, sql)
