"""DuckDB statements that state independently what the catalog jobs return."""

LOAD_CATALOG_LISTS_SQL = """
WITH e AS (
    SELECT resource, page_url, CAST(fetched_at AS TIMESTAMP) AS fetched_at, _partition_date,
           unnest(results) AS r
    FROM catalog_pages
), n AS (
    SELECT resource, r.name AS name, r.url AS url, fetched_at, page_url, _partition_date FROM e
    WHERE r.name IS NOT NULL
)
SELECT resource, name, url, fetched_at AS _ingested_at, _partition_date FROM (
    SELECT *, row_number() OVER (PARTITION BY resource, name
        ORDER BY fetched_at DESC, page_url DESC, url DESC NULLS LAST) AS rn FROM n)
WHERE rn = 1
"""


def _staged(resource: str, prefix: str) -> str:
    return f"""
SELECT TRY_CAST(NULLIF(regexp_extract(url, '/{resource}/(\\d+)/', 1), '') AS INTEGER) AS {prefix}_id,
       lower(trim(name)) AS {prefix}_name, url AS api_url, _ingested_at, _partition_date,
       name AS raw_name
FROM ({LOAD_CATALOG_LISTS_SQL}) WHERE resource = '{resource}'
"""


STG_CREATURES_SQL = f"SELECT * EXCLUDE (raw_name) FROM ({_staged('creature', 'creature')})"
STG_CREATURE_TYPES_SQL = f"SELECT * EXCLUDE (raw_name, _partition_date) FROM ({_staged('type', 'type')})"
STG_CREATURE_ABILITIES_SQL = f"""
SELECT ability_id, ability_name, api_url, _ingested_at, replace(raw_name, '-', ' ') AS ability_display_name
FROM ({_staged('ability', 'ability')})
"""

DIM_CREATURES_SQL = f"""
SELECT creature_id, creature_name,
    CAST(CASE WHEN creature_id <= 151 THEN 1 WHEN creature_id <= 251 THEN 2 WHEN creature_id <= 386 THEN 3
         WHEN creature_id <= 493 THEN 4 WHEN creature_id <= 649 THEN 5 WHEN creature_id <= 721 THEN 6
         WHEN creature_id <= 809 THEN 7 WHEN creature_id <= 905 THEN 8 ELSE 9 END AS INTEGER) AS generation,
    CASE WHEN creature_id <= 151 THEN 'Kanto' WHEN creature_id <= 251 THEN 'Johto'
         WHEN creature_id <= 386 THEN 'Hoenn' WHEN creature_id <= 493 THEN 'Sinnoh'
         WHEN creature_id <= 649 THEN 'Unova' WHEN creature_id <= 721 THEN 'Kalos'
         WHEN creature_id <= 809 THEN 'Alola' WHEN creature_id <= 905 THEN 'Galar' ELSE 'Paldea' END AS region,
    api_url, _ingested_at AS loaded_at
FROM ({STG_CREATURES_SQL})
"""

DIM_CREATURE_TYPES_SQL = f"""
SELECT type_id, type_name, upper(substr(type_name, 1, 1)) || substr(type_name, 2) AS type_display_name,
       api_url, _ingested_at AS loaded_at
FROM ({STG_CREATURE_TYPES_SQL})
"""

FCT_CREATURES_BY_GENERATION_SQL = f"""
WITH g AS (SELECT generation, region, count(*) AS creature_count, min(creature_id) AS first_creature_id,
                  max(creature_id) AS last_creature_id
           FROM ({DIM_CREATURES_SQL}) GROUP BY 1, 2)
SELECT *, CAST(((2 * 100 * 100 * CAST(creature_count AS HUGEINT) + sum(creature_count) OVER ())
                // (2 * sum(creature_count) OVER ())) AS DOUBLE) / 100 AS pct_of_total
FROM g
"""

REFRESH_CATALOG_DIMENSIONS_SQL = FCT_CREATURES_BY_GENERATION_SQL
