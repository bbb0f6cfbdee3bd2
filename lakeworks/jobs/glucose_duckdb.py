"""DuckDB statements that state independently what the glucose jobs return.

They run over the landed tables registered as views under their own names, with the DuckDB
session in UTC, and are used by the tests to check the Spark jobs. Ties the jobs may break either
way are avoided or broken the same way here.
"""

from lakeworks.functions.calendar import ISO8601_PATTERN

# The loaded raw readings: latest delivery per _id, validated; failing ids are absent.
LOADED_READINGS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY _id
        ORDER BY _ingested_at DESC, _load_id DESC, sgv DESC NULLS LAST, date DESC NULLS LAST,
                 dateString DESC NULLS LAST, direction DESC NULLS LAST, device DESC NULLS LAST,
                 type DESC NULLS LAST, trend DESC NULLS LAST, utcOffset DESC NULLS LAST,
                 sysTime DESC NULLS LAST) AS rn
    FROM glucose_entries
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(dateString, '{ISO8601_PATTERN[1:-1]}')
                   THEN CAST(try_cast(dateString AS TIMESTAMPTZ) AS TIMESTAMP) END AS ds
    FROM ranked WHERE rn = 1
)
SELECT _id, sgv, date, ds AS date_string, trend, direction, device, type,
       utcOffset AS utc_offset, CAST(sysTime AS TIMESTAMP) AS sys_time, _load_id,
       CAST(_ingested_at AS TIMESTAMP) AS _ingested_at, CAST(ds AS DATE) AS _partition_date
FROM parsed
WHERE sgv BETWEEN 1 AND 1000 AND date IS NOT NULL AND ds IS NOT NULL
  AND (direction IS NULL OR direction IN
       ('Flat','FortyFiveUp','FortyFiveDown','SingleUp','SingleDown','DoubleUp','DoubleDown','NONE'))
"""

STG_GLUCOSE_ENTRIES_SQL = f"""
WITH loaded AS ({LOADED_READINGS_SQL})
SELECT _id AS entry_id, sgv AS glucose_mg_dl, date_string AS timestamp_iso, direction, trend, device,
       type AS reading_type, utc_offset AS utc_offset_minutes,
       coalesce(date_string, epoch_ms(date)) AS reading_timestamp, sys_time,
       sys_time AS _ingested_at, _load_id
FROM loaded WHERE sgv BETWEEN 20 AND 600
"""

FCT_GLUCOSE_READINGS_SQL = f"""
WITH stg AS ({STG_GLUCOSE_ENTRIES_SQL}),
prev AS (
    SELECT *,
        lag(glucose_mg_dl) OVER w AS prev_g,
        lag(reading_timestamp) OVER w AS prev_ts
    FROM stg
    WINDOW w AS (PARTITION BY device ORDER BY reading_timestamp, entry_id)
)
SELECT entry_id, glucose_mg_dl, reading_timestamp, timestamp_iso, direction, trend, device,
    CAST(reading_timestamp AS DATE) AS reading_date,
    CAST(hour(reading_timestamp) AS INTEGER) AS hour_of_day,
    CAST(isodow(reading_timestamp) AS INTEGER) AS day_of_week,
    dayname(reading_timestamp) AS day_name,
    CASE WHEN glucose_mg_dl < 70 THEN 'hypoglycemia'
         WHEN glucose_mg_dl <= 180 THEN 'in_range'
         WHEN glucose_mg_dl <= 250 THEN 'hyperglycemia_mild'
         ELSE 'hyperglycemia_severe' END AS glucose_category,
    CASE WHEN glucose_mg_dl BETWEEN 70 AND 180 THEN 1 ELSE 0 END AS is_in_range,
    glucose_mg_dl - prev_g AS glucose_change_mg_dl,
    (epoch_us(reading_timestamp) - epoch_us(prev_ts)) // 60000000 AS minutes_since_last_reading
FROM prev
"""


def _half_up(p: str, q: str, places: int) -> str:
    """p / q rounded half away from zero for p >= 0, q > 0, in exact integer arithmetic."""
    scale = 10**places
    return f"CAST(((2 * {scale} * CAST({p} AS HUGEINT) + {q}) // (2 * CAST({q} AS HUGEINT))) AS DOUBLE) / {scale}"


DAILY_STATS = f"""
    count(*) AS reading_count,
    {_half_up('sum(glucose_mg_dl)', 'count(*)', 1)} AS avg_glucose_mg_dl,
    min(glucose_mg_dl) AS min_glucose_mg_dl,
    max(glucose_mg_dl) AS max_glucose_mg_dl,
    round(stddev_samp(glucose_mg_dl), 1) AS stddev_glucose_mg_dl,
    {_half_up('100 * count(*) FILTER (WHERE glucose_mg_dl BETWEEN 70 AND 180)', 'count(*)', 1)} AS time_in_range_pct,
    {_half_up('100 * count(*) FILTER (WHERE glucose_mg_dl < 70)', 'count(*)', 1)} AS time_below_range_pct,
    {_half_up('100 * count(*) FILTER (WHERE glucose_mg_dl > 180)', 'count(*)', 1)} AS time_above_range_pct,
    {_half_up('331000 * count(*) + 2392 * sum(glucose_mg_dl)', '100000 * count(*)', 2)} AS estimated_a1c_pct
"""

FCT_DAILY_GLUCOSE_METRICS_SQL = f"""
WITH fct AS ({FCT_GLUCOSE_READINGS_SQL})
SELECT reading_date, dayname(reading_date) AS day_name,
    CAST(isodow(reading_date) AS INTEGER) AS day_of_week,
    CAST(week(reading_date) AS INTEGER) AS week_of_year,
    CAST(month(reading_date) AS INTEGER) AS month, CAST(year(reading_date) AS INTEGER) AS year,
    {DAILY_STATS}
FROM fct GROUP BY reading_date
"""

DEVICE_DAILY_GLUCOSE_METRICS_SQL = f"""
WITH fct AS ({FCT_GLUCOSE_READINGS_SQL})
SELECT device, reading_date, reading_count, avg_glucose_mg_dl, stddev_glucose_mg_dl,
       time_in_range_pct, time_below_range_pct, time_above_range_pct, estimated_a1c_pct
FROM (SELECT device, reading_date, {DAILY_STATS} FROM fct GROUP BY device, reading_date)
"""

MRT_GLUCOSE_READINGS_SQL = f"""
WITH fct AS ({FCT_GLUCOSE_READINGS_SQL})
SELECT entry_id, glucose_mg_dl, reading_timestamp, direction, trend, device, reading_date,
       hour_of_day, day_of_week, day_name, glucose_category, is_in_range, glucose_change_mg_dl
FROM fct
"""

MRT_GLUCOSE_OVERVIEW_SQL = f"""
WITH daily AS ({FCT_DAILY_GLUCOSE_METRICS_SQL}),
recent AS (
    SELECT * FROM daily WHERE reading_date BETWEEN DATE '2025-03-31' - INTERVAL 90 DAY AND DATE '2025-03-31'
)
SELECT reading_date, day_name, week_of_year, month, year, reading_count, avg_glucose_mg_dl,
    min_glucose_mg_dl, max_glucose_mg_dl, stddev_glucose_mg_dl, time_in_range_pct,
    time_below_range_pct, time_above_range_pct, estimated_a1c_pct,
    avg(estimated_a1c_pct) OVER (ORDER BY reading_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
        AS estimated_a1c_7d_avg,
    (round(avg_glucose_mg_dl * 10) - lag(round(avg_glucose_mg_dl * 10)) OVER (ORDER BY reading_date)) / 10
        AS glucose_change_from_prev_day,
    CASE WHEN avg_glucose_mg_dl > 0 AND stddev_glucose_mg_dl IS NOT NULL THEN
        {_half_up('CAST(round(stddev_glucose_mg_dl * 10) AS BIGINT) * 100', 'CAST(round(avg_glucose_mg_dl * 10) AS BIGINT)', 1)}
    END AS coefficient_of_variation
FROM recent
"""

_LAST_30_DAYS = """
    SELECT * FROM mr WHERE reading_timestamp >= TIMESTAMP '2025-03-01 00:00:00'
                       AND reading_timestamp < TIMESTAMP '2025-04-01 00:00:00'
"""

GLUCOSE_HOURLY_PERCENTILES_EXACT_SQL = f"""
WITH mr AS ({MRT_GLUCOSE_READINGS_SQL}),
recent AS ({_LAST_30_DAYS}),
ranked AS (
    SELECT hour_of_day, day_of_week, glucose_mg_dl,
           row_number() OVER (PARTITION BY hour_of_day, day_of_week ORDER BY glucose_mg_dl) AS rk,
           count(*) OVER (PARTITION BY hour_of_day, day_of_week) AS n
    FROM recent
)
SELECT hour_of_day, day_of_week, max(n) AS reading_count,
    max(glucose_mg_dl) FILTER (WHERE rk = ceil(0.25 * n)) AS p25_glucose_mg_dl,
    max(glucose_mg_dl) FILTER (WHERE rk = ceil(0.5 * n)) AS median_glucose_mg_dl,
    max(glucose_mg_dl) FILTER (WHERE rk = ceil(0.75 * n)) AS p75_glucose_mg_dl
FROM ranked GROUP BY hour_of_day, day_of_week
"""

# Exact quartiles stand in for the approximate ones: the job's sketch is checked against them
# within its stated rank error by the tests.
MRT_GLUCOSE_HOURLY_PATTERNS_SQL = f"""
WITH mr AS ({MRT_GLUCOSE_READINGS_SQL}),
recent AS ({_LAST_30_DAYS})
SELECT hour_of_day, day_of_week, day_name, count(*) AS reading_count,
    {_half_up('sum(glucose_mg_dl)', 'count(*)', 1)} AS avg_glucose_mg_dl,
    {_half_up('100 * count(*) FILTER (WHERE glucose_mg_dl BETWEEN 70 AND 180)', 'count(*)', 1)} AS time_in_range_pct,
    round(stddev_samp(glucose_mg_dl), 1) AS stddev_glucose_mg_dl
FROM recent GROUP BY hour_of_day, day_of_week, day_name
"""

ANALYST_ROW_COUNT_SQL = f"WITH l AS ({LOADED_READINGS_SQL}) SELECT count(*) AS total_rows FROM l"

ANALYST_DATE_RANGE_SQL = f"""
WITH l AS ({LOADED_READINGS_SQL})
SELECT min(date) AS min_date, max(date) AS max_date,
       count(DISTINCT CAST(epoch_ms(date) AS DATE)) AS distinct_days FROM l
"""

ANALYST_LATEST_READINGS_SQL = f"""
WITH l AS ({LOADED_READINGS_SQL})
SELECT _id, date_string, sgv, direction, device FROM l ORDER BY date DESC, _id DESC LIMIT 10
"""

ANALYST_LAST_WEEK_SQL = f"""
WITH l AS ({LOADED_READINGS_SQL}),
m AS (SELECT max(date) AS mx FROM l)
SELECT CAST(epoch_ms(date) AS DATE) AS day, count(*) AS readings,
       {_half_up('sum(sgv)', 'count(*)', 1)} AS avg_glucose, min(sgv) AS min_glucose, max(sgv) AS max_glucose
FROM l, m WHERE sgv IS NOT NULL AND date >= mx - 604800000
GROUP BY 1 ORDER BY 1 DESC LIMIT 7
"""

ANALYST_LAST_DAY_SQL = f"""
WITH l AS ({LOADED_READINGS_SQL})
SELECT _id, date, sgv, direction, device FROM l
WHERE date >= epoch_ms(TIMESTAMP '2025-04-01 00:00:00') - 86400000
"""

DASHBOARD_RECENT_OVERVIEW_SQL = f"""
WITH o AS ({MRT_GLUCOSE_OVERVIEW_SQL})
SELECT reading_date, reading_count, avg_glucose_mg_dl, time_in_range_pct, estimated_a1c_pct,
       coefficient_of_variation
FROM o ORDER BY reading_date DESC LIMIT 30
"""

DASHBOARD_IN_RANGE_DAYS_SQL = f"""
WITH o AS ({MRT_GLUCOSE_OVERVIEW_SQL})
SELECT reading_date, time_in_range_pct, avg_glucose_mg_dl FROM o
WHERE time_in_range_pct >= 70 ORDER BY reading_date DESC
"""

DEVICE_READING_GAPS_SQL = f"""
WITH stg AS ({STG_GLUCOSE_ENTRIES_SQL}),
prev AS (
    SELECT entry_id, device, reading_timestamp,
           lag(reading_timestamp) OVER (PARTITION BY device ORDER BY reading_timestamp, entry_id) AS p
    FROM stg
)
SELECT entry_id, device, p AS gap_start, reading_timestamp AS gap_end,
       (epoch_us(reading_timestamp) - epoch_us(p)) // 60000000 AS gap_minutes
FROM prev WHERE (epoch_us(reading_timestamp) - epoch_us(p)) // 60000000 > 15
"""

CHECK_READING_RULE_VIOLATIONS_SQL = f"""
WITH fct AS ({FCT_GLUCOSE_READINGS_SQL})
SELECT entry_id, device, glucose_change_mg_dl, minutes_since_last_reading FROM fct
WHERE abs(glucose_change_mg_dl) > 100 AND minutes_since_last_reading <= 5
"""

ALERT_SUSTAINED_VARIABILITY_SQL = f"""
WITH daily AS ({FCT_DAILY_GLUCOSE_METRICS_SQL}),
cv AS (
    SELECT reading_date, 100 * stddev_glucose_mg_dl / avg_glucose_mg_dl AS cv FROM daily
    WHERE avg_glucose_mg_dl > 0 AND stddev_glucose_mg_dl IS NOT NULL
),
high AS (
    SELECT reading_date, cv,
           reading_date - CAST(row_number() OVER (ORDER BY reading_date) AS INTEGER) AS grp
    FROM cv WHERE cv > 40
)
SELECT min(reading_date) AS run_start, max(reading_date) AS run_end, count(*) AS days, max(cv) AS max_cv
FROM high GROUP BY grp HAVING count(*) >= 7
"""

DEDUP_FIRST_READINGS_SQL = """
SELECT _id, sgv, date, direction, _load_id, CAST(_ingested_at AS TIMESTAMP) AS _ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY _id
        ORDER BY _ingested_at, _load_id, sgv NULLS FIRST, date NULLS FIRST,
                 dateString NULLS FIRST, direction NULLS FIRST, device NULLS FIRST, type NULLS FIRST,
                 trend NULLS FIRST, utcOffset NULLS FIRST, sysTime NULLS FIRST) AS rn
    FROM glucose_entries) WHERE rn = 1
"""

EXTRACT_READING_DAY_SQL = """
SELECT _id, sgv, date, dateString, _load_id FROM glucose_entries
WHERE date >= epoch_ms(TIMESTAMP '2025-01-15 00:00:00') AND date < epoch_ms(TIMESTAMP '2025-01-16 00:00:00')
"""

BACKFILL_GLUCOSE_DAYS_SQL = f"""
SELECT * FROM ({LOADED_READINGS_SQL})
WHERE _partition_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
"""

READING_QUARANTINE_SUMMARY_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY _id
        ORDER BY _ingested_at DESC, _load_id DESC, sgv DESC NULLS LAST, date DESC NULLS LAST,
                 dateString DESC NULLS LAST, direction DESC NULLS LAST, device DESC NULLS LAST,
                 type DESC NULLS LAST, trend DESC NULLS LAST, utcOffset DESC NULLS LAST,
                 sysTime DESC NULLS LAST) AS rn
    FROM glucose_entries
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(dateString, '{ISO8601_PATTERN[1:-1]}')
                   THEN try_cast(dateString AS TIMESTAMPTZ) END AS ds
    FROM ranked WHERE rn = 1
), rules AS (
    SELECT CAST(_ingested_at AS DATE) AS load_date, unnest([
        CASE WHEN sgv IS NULL THEN 'sgv_not_null' END,
        CASE WHEN sgv NOT BETWEEN 1 AND 1000 THEN 'sgv_range' END,
        CASE WHEN date IS NULL THEN 'date_not_null' END,
        CASE WHEN ds IS NULL THEN 'date_string_parses' END,
        CASE WHEN direction NOT IN ('Flat','FortyFiveUp','FortyFiveDown','SingleUp','SingleDown',
                                    'DoubleUp','DoubleDown','NONE') THEN 'direction_accepted' END
    ]) AS rule
    FROM parsed
)
SELECT rule, load_date, count(*) AS quarantined_ids FROM rules WHERE rule IS NOT NULL GROUP BY ALL
"""

AMBULATORY_GLUCOSE_PROFILE_SQL = f"""
WITH mr AS ({MRT_GLUCOSE_READINGS_SQL}),
recent AS (
    SELECT * FROM mr WHERE reading_timestamp >= TIMESTAMP '2025-03-17 00:00:00'
                       AND reading_timestamp < TIMESTAMP '2025-04-01 00:00:00'
),
ranked AS (
    SELECT hour_of_day, glucose_mg_dl,
           row_number() OVER (PARTITION BY hour_of_day ORDER BY glucose_mg_dl) AS rk,
           count(*) OVER (PARTITION BY hour_of_day) AS n
    FROM recent
)
SELECT hour_of_day, max(n) AS reading_count,
    max(glucose_mg_dl) FILTER (WHERE rk = ceil(0.05 * n)) AS p05_glucose_mg_dl,
    max(glucose_mg_dl) FILTER (WHERE rk = ceil(0.25 * n)) AS p25_glucose_mg_dl,
    max(glucose_mg_dl) FILTER (WHERE rk = ceil(0.5 * n)) AS median_glucose_mg_dl,
    max(glucose_mg_dl) FILTER (WHERE rk = ceil(0.75 * n)) AS p75_glucose_mg_dl,
    max(glucose_mg_dl) FILTER (WHERE rk = ceil(0.95 * n)) AS p95_glucose_mg_dl
FROM ranked GROUP BY hour_of_day
"""

GLUCOSE_EXCURSION_EPISODES_SQL = f"""
WITH kinds AS (
    SELECT *, CASE WHEN glucose_mg_dl < 70 THEN 'low' WHEN glucose_mg_dl > 180 THEN 'high' ELSE 'none' END AS kind
    FROM ({FCT_GLUCOSE_READINGS_SQL})),
breaks AS (
    SELECT *, CASE WHEN kind = lag(kind) OVER series AND minutes_since_last_reading <= 15 THEN 0 ELSE 1 END AS is_break
    FROM kinds WINDOW series AS (PARTITION BY device ORDER BY reading_timestamp, entry_id)),
runs AS (SELECT *, sum(is_break) OVER (PARTITION BY device ORDER BY reading_timestamp, entry_id) AS run FROM breaks)
SELECT device, min(reading_timestamp) AS episode_start, max(reading_timestamp) AS episode_end, kind,
    (epoch_us(max(reading_timestamp)) - epoch_us(min(reading_timestamp))) // 60000000 AS duration_minutes, count(*) AS reading_count,
    CASE kind WHEN 'low' THEN min(glucose_mg_dl) ELSE max(glucose_mg_dl) END AS extreme_glucose_mg_dl
FROM runs WHERE kind <> 'none' GROUP BY device, run, kind
HAVING max(reading_timestamp) - min(reading_timestamp) >= INTERVAL 15 MINUTE
"""
