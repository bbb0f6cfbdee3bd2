"""Catalog models: unpack list pages, merge lists by name, stage them, build dimensions.

Pages carry their entries in a `results` array; `inline` turns them into rows on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.categorize import upper_bound_labels
from lakeworks.functions.numeric import ratio_half_up
from lakeworks.functions.text import capitalize_first, clean_name, hyphens_to_spaces, url_id
from lakeworks.operators.dedup import latest_per_key

RESOURCES = ["creature", "type", "ability", "move", "generation"]

# Inclusive upper id bound of each generation 1-8 and its region; other ids are generation 9.
GENERATION_BOUNDS = [151, 251, 386, 493, 649, 721, 809, 905]
GENERATION_REGIONS = ["Kanto", "Johto", "Hoenn", "Sinnoh", "Unova", "Kalos", "Alola", "Galar", "Paldea"]


def catalog_entries(pages: DataFrame) -> DataFrame:
    """One row per entry of every page, with the page's resource, url and fetch time."""
    return pages.select(
        "resource", "page_url", "fetched_at", "_partition_date", F.inline_outer("results")
    ).where(F.col("name").isNotNull() | F.col("url").isNotNull())


def load_catalog_lists(pages: DataFrame) -> DataFrame:
    """Merge the lists on (resource, name): the entry of the latest fetch wins.

    Latest means greatest fetched_at, then page_url, then url within a page. Entries with a
    NULL name cannot be merged and are dropped; entries missing from later fetches stay.
    """
    entries = catalog_entries(pages).where(F.col("name").isNotNull())
    latest = latest_per_key(entries, ["resource", "name"], ["fetched_at", "page_url", "url"])
    return latest.select(
        "resource",
        "name",
        "url",
        F.col("fetched_at").alias("_ingested_at"),
        "_partition_date",
    )


def _staged(lists: DataFrame, resource: str, prefix: str) -> DataFrame:
    rows = lists.where(F.col("resource") == resource)
    return rows.select(
        url_id("url", resource).alias(f"{prefix}_id"),
        clean_name("name").alias(f"{prefix}_name"),
        F.col("url").alias("api_url"),
        "_ingested_at",
        "_partition_date",
        F.col("name").alias("_raw_name"),
    )


def stg_creatures(lists: DataFrame) -> DataFrame:
    return _staged(lists, "creature", "creature").drop("_raw_name")


def stg_creature_types(lists: DataFrame) -> DataFrame:
    return _staged(lists, "type", "type").drop("_raw_name", "_partition_date")


def stg_creature_abilities(lists: DataFrame) -> DataFrame:
    s = _staged(lists, "ability", "ability")
    return s.select(
        "ability_id", "ability_name", "api_url", "_ingested_at",
        hyphens_to_spaces("_raw_name").alias("ability_display_name"),
    )


def dim_creatures(stg: DataFrame) -> DataFrame:
    """Generation and region from id ranges; any other id, NULL included, is generation 9."""
    cid = F.col("creature_id")
    bounds = list(zip(GENERATION_BOUNDS, range(1, 9)))
    regions = list(zip(GENERATION_BOUNDS, GENERATION_REGIONS[:8]))
    return stg.select(
        "creature_id",
        "creature_name",
        upper_bound_labels(cid, bounds, 9).cast("int").alias("generation"),
        upper_bound_labels(cid, regions, GENERATION_REGIONS[8]).alias("region"),
        "api_url",
        F.col("_ingested_at").alias("loaded_at"),
    )


def dim_creature_types(stg: DataFrame) -> DataFrame:
    return stg.select(
        "type_id",
        "type_name",
        capitalize_first("type_name").alias("type_display_name"),
        "api_url",
        F.col("_ingested_at").alias("loaded_at"),
    )


def fct_creatures_by_generation(dim: DataFrame) -> DataFrame:
    """Count, id span and share of all creatures per generation (a window over <= 9 rows)."""
    agg = dim.groupBy("generation", "region").agg(
        F.count(F.lit(1)).alias("creature_count"),
        F.min("creature_id").alias("first_creature_id"),
        F.max("creature_id").alias("last_creature_id"),
    )
    total = F.sum("creature_count").over(Window.partitionBy())
    return agg.select(
        "generation", "region", "creature_count", "first_creature_id", "last_creature_id",
        ratio_half_up(F.col("creature_count") * 100, total, 2).alias("pct_of_total"),
    )
