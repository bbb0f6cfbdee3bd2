"""Landed JSON pages and table statistics."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import types as T

from lake_compare import data_dir, duck
from lakeworks.jobs import quality as Q
from lakeworks.operators.dedup import latest_per_key
from lakeworks.sources.json_pages import read_json_pages

ENTRY = T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])


def _write(folder, name, payload):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(json.dumps(payload))


def test_three_page_shapes_keep_arrival_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up catalog pages for the test.
    _write(folder, "a-0001.json", [{"name": "x", "url": "u1"}, {"name": "x", "url": "u2"}])
    _write(folder, "b-0001.json", {"name": "y", "url": "u3"})
    _write(folder, "c-0001.json", {"count": 2, "results": [{"name": "z", "url": "u4"}, None]})
    arr = read_json_pages(spark, f"{folder}/a-*.json", ENTRY, "array")
    assert [(r.name, r.url, r._position) for r in arr.orderBy("_position").collect()] == [("x", "u1", 0), ("x", "u2", 1)]
    # "Last" by arrival order picks the later record of the page.
    last = latest_per_key(arr, ["name"], ["_source_file", "_position"]).collect()
    assert [(r.name, r.url) for r in last] == [("x", "u2")]
    obj = read_json_pages(spark, f"{folder}/b-*.json", ENTRY, "object").collect()
    assert [(r.name, r.url) for r in obj] == [("y", "u3")]
    env = read_json_pages(
        spark, f"{folder}/c-*.json", ENTRY, "envelope",
        envelope_fields=T.StructType([T.StructField("count", T.LongType())]),
    ).collect()
    assert [(r.name, r.url, r["count"]) for r in env] == [("z", "u4", 2)]


def test_table_file_stats_match_parquet_metadata(spark):
    rows = {r.table_name: r for r in Q.table_file_stats(spark, data_dir("sf0.001")).collect()}
    con = duck("sf0.001")
    for name, r in rows.items():
        path = os.path.join(data_dir("sf0.001"), f"{name}.parquet")
        assert r.row_count == con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        assert r.total_bytes == os.path.getsize(path)
        assert r.file_count == 1


def test_stored_layers_are_queryable_with_sql(spark):
    import tempfile as tf

    from lakeworks.jobs import pipelines as P
    from lakeworks.sources.tables import register_views

    root = tf.mkdtemp(prefix="run-", dir="/tmp")
    P.refresh_repository_marts(spark, data_dir("sf0.001"), root=root)
    names = register_views(spark, root)
    assert {"silver_stg_repository_history", "gold_fct_repository_stats", "marts_mrt_language_distribution"} <= set(names)
    top = spark.sql(
        "SELECT primary_language FROM marts_mrt_language_distribution WHERE popularity_rank = 1"
    ).collect()
    assert len(top) == 1


def test_catalog_refresh_keeps_entries_missing_from_later_fetches(spark):
    import tempfile as tf

    from lakeworks.jobs import catalog as C
    from lakeworks.sources.landed import read_landed

    base = data_dir("sf0.001")
    root = tf.mkdtemp(prefix="run-", dir="/tmp")
    pages = read_landed(spark, base, "catalog_pages")
    first = pages.agg({"fetched_at": "min"}).collect()[0][0]
    early = f"{root}/landed_early"
    pages.where(pages.fetched_at == first).write.parquet(f"{early}/catalog_pages.parquet")
    C.refresh_catalog_dimensions(spark, early, root=f"{root}/tables")
    two = C.refresh_catalog_dimensions(spark, base, root=f"{root}/tables")
    one = C.refresh_catalog_dimensions(spark, base)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
