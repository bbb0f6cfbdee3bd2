"""Physical-plan properties: filters reach the scan, scans prune columns, no Python in the plan."""

from __future__ import annotations

from lake_compare import data_dir
from lakeworks.jobs import activity as A
from lakeworks.jobs import glucose as G
from lakeworks.jobs import quality as Q
from lakeworks.jobs import repositories as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_parquet_scan(spark):
    plan = _plan(G.extract_reading_day(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan


def test_scans_read_only_the_columns_a_job_needs(spark):
    plan = _plan(Q.check_feed_freshness(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<_ingested_at:timestamp>" in plan
    assert "payload" not in plan and "sgv" not in plan
    stats = _plan(R.fct_repository_stats(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,name:string,full_name:string,stargazers_count:bigint" in stats


def test_models_run_without_python_udfs(spark):
    base = data_dir("sf0.001")
    for df in (G.fct_glucose_readings(spark, base), G.mrt_glucose_hourly_patterns(spark, base),
               A.fct_daily_activity_metrics(spark, base), R.mrt_language_distribution(spark, base)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
