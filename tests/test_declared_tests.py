"""Tests declared for models and raw tables, on rows with seeded faults."""

import tempfile

from lake_compare import data_dir

from lakeworks.jobs import quality
from lakeworks.sources.tables import read_table


def test_every_model_test_is_reported(spark):
    found = quality.run_glucose_model_tests(spark, data_dir("odd")).collect()
    assert len({(row.model, row.column_name, row.test) for row in found}) == len(found) == 43
    assert all(row.passed == (row.failed_count == 0) for row in found)


def test_seeded_model_faults(spark):
    rows = [(1, 5), (1, None), (24, 5), (None, 5)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    models = {"mrt_glucose_hourly_patterns": spark.createDataFrame(rows, "hour_of_day int, reading_count long")}
    found = {(row.column_name, row.test): row.failed_count for row in quality.run_model_tests(spark, models, folder).collect()}
    assert found == {("hour_of_day", "not_null"): 1, ("reading_count", "not_null"): 1, ("hour_of_day", "accepted_values"): 1}
    samples = {row.check_name: row.samples for row in read_table(spark, f"{folder}/mrt_glucose_hourly_patterns").collect()}
    assert samples["hour_of_day accepted_values"] == ["24"] and samples["reading_count not_null"] == ['{"hour_of_day":1}']


def test_seeded_raw_faults(spark):
    # Made-up profiles: a repeated id, a missing login, a negative count, a count that arrives as text, and no `name`.
    rows = [(1, "ann", 1, "2", 0, "t"), (1, None, -1, "x", 0, "t"), (None, "", 3, "4", 0, "t")]
    profiles = spark.createDataFrame(rows, "id long, login string, followers long, following string, public_repos long, created_at string")
    found = quality.raw_schema_report(spark, {"user_profile": profiles.limit(3)}, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert {row.column_name: (row.type_ok, row.failed_count, row.total_count, row.passed) for row in found.collect()} == {
        "id": (True, 3, 3, False), "login": (True, 1, 3, False), "name": (False, 0, 3, False), "created_at": (True, 0, 3, True),
        "followers": (True, 1, 3, False), "following": (False, 0, 3, False), "public_repos": (True, 0, 3, True),
    }


def test_landed_raw_tables(spark):
    found = quality.check_raw_activity_schemas(spark, data_dir("odd")).collect()
    assert len(found) == 20 and all(row.type_ok for row in found)
