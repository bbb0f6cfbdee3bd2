"""Catalog jobs over the landed list pages; each takes (spark, base)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.dedup import latest_per_key
from lakeworks.plans import catalog as c
from lakeworks.session import use_utc, work_dir
from lakeworks.sources.landed import read_landed
from lakeworks.sources.tables import merge_into_table, read_table, try_read_table, write_table


def _pages(spark, base):
    use_utc(spark)
    return read_landed(spark, base, "catalog_pages")


def lists(spark: SparkSession, base: str) -> DataFrame:
    return c.load_catalog_lists(_pages(spark, base))


def store_catalog_lists(spark: SparkSession, pages: DataFrame, table: str) -> None:
    """Merge landed pages into the list table, one folder per resource, keyed by name.

    A stored entry is replaced only by a newer fetch; entries missing from later fetches stay.
    """
    merged = c.load_catalog_lists(pages)
    stored = try_read_table(spark, table)
    if stored is not None:
        hit = stored.join(merged.select("resource", "name"), ["resource", "name"], "left_semi").select(
            "name", "url", "_ingested_at", "_partition_date", "resource"
        )
        both = merged.unionByName(hit)
        merged = latest_per_key(both, ["resource", "name"], ["_ingested_at", "url"])
    merge_into_table(spark, table, merged, ["resource", "name"], "resource")


def load_catalog_lists(spark: SparkSession, base: str) -> DataFrame:
    table = f"{work_dir(spark, 'load_catalog_lists')}/raw/catalog_lists"
    store_catalog_lists(spark, _pages(spark, base), table)
    return read_table(spark, table).select("resource", "name", "url", "_ingested_at", "_partition_date")


def stg_creatures(spark, base):
    return c.stg_creatures(lists(spark, base))


def stg_creature_types(spark, base):
    return c.stg_creature_types(lists(spark, base))


def stg_creature_abilities(spark, base):
    return c.stg_creature_abilities(lists(spark, base))


def dim_creatures(spark, base):
    return c.dim_creatures(c.stg_creatures(lists(spark, base)))


def dim_creature_types(spark, base):
    return c.dim_creature_types(c.stg_creature_types(lists(spark, base)))


def fct_creatures_by_generation(spark, base):
    return c.fct_creatures_by_generation(c.dim_creatures(c.stg_creatures(lists(spark, base))))


def refresh_catalog_dimensions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Catalog job: merge the lists, rebuild staging and gold tables, return the generation fact.

    With a persistent `root` the stored lists keep entries that later fetches no longer list.
    """
    root = root or work_dir(spark, "refresh_catalog_dimensions")
    store_catalog_lists(spark, _pages(spark, base), f"{root}/raw/catalog_lists")
    stored = read_table(spark, f"{root}/raw/catalog_lists")
    staged = {
        "stg_creatures": c.stg_creatures(stored),
        "stg_creature_types": c.stg_creature_types(stored),
        "stg_creature_abilities": c.stg_creature_abilities(stored),
    }
    for name, df in staged.items():
        write_table(df, f"{root}/silver/{name}")
    creatures = read_table(spark, f"{root}/silver/stg_creatures")
    types = read_table(spark, f"{root}/silver/stg_creature_types")
    write_table(c.dim_creatures(creatures), f"{root}/gold/dim_creatures")
    write_table(c.dim_creature_types(types), f"{root}/gold/dim_creature_types")
    dims = read_table(spark, f"{root}/gold/dim_creatures")
    write_table(c.fct_creatures_by_generation(dims), f"{root}/gold/fct_creatures_by_generation")
    return read_table(spark, f"{root}/gold/fct_creatures_by_generation").orderBy(F.col("generation"))
