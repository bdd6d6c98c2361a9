"""DuckDB reference queries for the care workload, run against views named after the input tables."""


def _parse_date_sql(column: str) -> str:
    format_check = rf"regexp_full_match({column}, '\d\d?/\d\d?/\d{{4}}') AND {column} NOT LIKE '%0000'"
    return f"if({format_check}, try_strptime({column}, '%d/%m/%Y')::DATE, NULL) AS {column}_dt"


def _invalid_dates_sql(table: str, relation: str, column: str) -> str:
    return rf"""
    SELECT '{table}', row_index, '{column}', {column}, 'bad_date' FROM {relation}
    WHERE {column}_dt IS NULL AND regexp_matches({column}, '[^\s\pZ]')"""


# The ethnic groups and age bands are deliberately duplicated here so that the tests also verify the code lists.
_CLEANED_CTES = f"""
    header AS (
        SELECT *, {_parse_date_sql("dob")}, {_parse_date_sql("mc_dob")},
            CASE
                WHEN ethnic IN ('WBRI', 'WIRI', 'WIRT', 'WROM', 'WOTH') THEN 'White'
                WHEN ethnic IN ('MWBC', 'MWBA', 'MWAS', 'MOTH') THEN 'Mixed'
                WHEN ethnic IN ('AIND', 'APKN', 'ABAN', 'AOTH') THEN 'Asian'
                WHEN ethnic IN ('BCRB', 'BAFR', 'BOTH') THEN 'Black'
                WHEN ethnic = 'CHNE' THEN 'Chinese'
                WHEN ethnic = 'OOTH' THEN 'Other'
                WHEN ethnic = 'REFU' THEN 'Refused'
                WHEN ethnic = 'NOBT' THEN 'Not Obtained'
            END AS ethnicity,
            ((20140331 - strftime(dob_dt, '%Y%m%d')::INT) // 10000)::INT AS age,
            CASE
                WHEN age < 1 THEN 'a) Under 1 year'
                WHEN age < 5 THEN 'b) 1 to 4 years'
                WHEN age < 10 THEN 'c) 5 to 9 years'
                WHEN age < 16 THEN 'd) 10 to 16 years'
                WHEN age IS NOT NULL THEN 'e) 16 years and over'
                ELSE 'f) Age error'
            END AS age_buckets
        FROM care_header),
    episode AS (
        SELECT *, {_parse_date_sql("decom")}, {_parse_date_sql("date_ceased")},
            year(decom_dt)::INT AS decom_year, (date_ceased_dt - decom_dt)::INT AS days
        FROM care_episodes),
    absent AS (
        SELECT *, {_parse_date_sql("mis_start")}, {_parse_date_sql("mis_end")}, (mis_end_dt - mis_start_dt)::INT AS calendar_days,
            (sign(calendar_days) * len([
                step FOR step IN range(0, calendar_days, if(calendar_days < 0, -1, 1))
                IF isodow(mis_start_dt + step::INT) <= 5]))::INT AS business_days
        FROM care_missing),
    flagged AS (
        SELECT DISTINCT child,
            if(EXISTS (SELECT 1 FROM care_missing m WHERE m.child IS NOT DISTINCT FROM e.child), 'Yes', 'No') AS on_both
        FROM care_episodes e)
"""

CLEAN_HEADER = f"WITH {_CLEANED_CTES} SELECT * EXCLUDE (row_index) FROM header"

CLEAN_EPISODES = f"WITH {_CLEANED_CTES} SELECT * EXCLUDE (row_index) FROM episode"

ABSENCE_DURATIONS = f"""WITH {_CLEANED_CTES}
SELECT row_index, child, mis_start_dt, mis_end_dt, calendar_days, business_days FROM absent
"""

CHILDREN_MISSING_FLAGS = f"WITH {_CLEANED_CTES} SELECT * FROM flagged"

STANDARD_MEASURES = f"""WITH {_CLEANED_CTES},
    item AS (
        SELECT 'ethnicity' AS measure, 'all' AS period, ethnicity AS value FROM header
        UNION ALL SELECT 'age_buckets', 'all', age_buckets FROM header
        UNION ALL SELECT 'episodes_per_child', 'all', nullif(count(child), 0)::VARCHAR FROM episode GROUP BY child
        UNION ALL SELECT 'starts_per_year', 'all', decom_year::VARCHAR FROM episode
        UNION ALL SELECT 'placements_by_year', decom_year::VARCHAR, place FROM episode
        UNION ALL SELECT 'been_missing', 'all', on_both FROM flagged)
SELECT *, count(*) AS count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY measure, period) AS percentage
FROM item WHERE period IS NOT NULL AND value IS NOT NULL GROUP BY measure, period, value
"""

VALUE_ERRORS = f"""WITH {_CLEANED_CTES}
SELECT 'care_header' AS table_name, row_index, 'ethnic' AS column_name, ethnic AS value, 'unknown_code' AS reason
FROM header WHERE ethnicity IS NULL
UNION ALL {_invalid_dates_sql("care_header", "header", "dob")}
UNION ALL {_invalid_dates_sql("care_header", "header", "mc_dob")}
UNION ALL {_invalid_dates_sql("care_episodes", "episode", "decom")}
UNION ALL {_invalid_dates_sql("care_episodes", "episode", "date_ceased")}
UNION ALL {_invalid_dates_sql("care_missing", "absent", "mis_start")}
UNION ALL {_invalid_dates_sql("care_missing", "absent", "mis_end")}
"""

DUPLICATE_KEYS = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'care_header' AS table_name, child, '' AS start_text FROM care_header
    UNION ALL SELECT 'care_episodes', child, decom FROM care_episodes
    UNION ALL SELECT 'care_missing', child, mis_start FROM care_missing)
WHERE child IS NOT NULL AND start_text IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHILDREN_WITHOUT_HEADER = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'care_episodes' AS table_name, child FROM care_episodes
    UNION ALL SELECT 'care_missing', child FROM care_missing)
ANTI JOIN care_header USING (child) WHERE child IS NOT NULL GROUP BY ALL
"""

EPISODE_BREAKS = f"""WITH {_CLEANED_CTES},
    daily AS (
        SELECT * FROM episode WHERE decom_dt IS NOT NULL
        QUALIFY row_index = min(row_index) OVER (PARTITION BY child, decom_dt))
SELECT later.child, later.row_index, earlier.row_index AS previous_row_index,
    CASE sign(later.decom_dt - earlier.date_ceased_dt) WHEN 1 THEN 'gap' WHEN -1 THEN 'overlap' ELSE 'left_open' END
        AS finding,
    abs(later.decom_dt - earlier.date_ceased_dt)::INT AS days
FROM daily later ASOF JOIN daily earlier ON later.child = earlier.child AND later.decom_dt > earlier.decom_dt
WHERE later.decom_dt IS DISTINCT FROM earlier.date_ceased_dt
"""

ETHNICITY_NOT_STATED = """
SELECT row_index, child, authority, dob, ethnic FROM care_header WHERE ethnic = 'REFU' OR ethnic = 'NOBT'
"""

MOTHER_SHARES = """
SELECT 'mother' AS measure, coalesce(mother, 'No') AS value, count(*) AS count,
    100 * count(*) / (SELECT count(*) FROM care_header) AS percentage
FROM care_header GROUP BY 2
"""

AUTHORITY_MEASURES = """
WITH placed AS (
        SELECT authority, child, count(*) OVER (PARTITION BY authority, child) AS stays FROM care_episodes
        WHERE authority IS NOT NULL AND child IS NOT NULL),
    totals AS (
        SELECT authority, count(*) AS episodes, count(DISTINCT child) AS children,
            count(DISTINCT child) FILTER (stays > 1) AS children_multiple,
            count(DISTINCT child) FILTER (child IN (SELECT child FROM care_missing)) AS children_missing
        FROM placed GROUP BY authority)
SELECT *, 100 * children_missing / children AS missing_percentage,
    rank() OVER (ORDER BY children_missing / children DESC) AS missing_rank
FROM totals
"""

MISSING_BY_AGE = f"""WITH {_CLEANED_CTES},
    aged AS (
        SELECT child, age FROM header WHERE child IS NOT NULL
        QUALIFY row_index = min(row_index) OVER (PARTITION BY child))
SELECT age, count(DISTINCT aged.child) AS children, count(DISTINCT absent.child) AS children_missing,
    count(absent.child) AS absences, 100 * children_missing / children AS missing_percentage,
    avg(business_days) FILTER (calendar_days >= 0) AS mean_business_days
FROM aged LEFT JOIN absent ON absent.child = aged.child WHERE age IS NOT NULL GROUP BY age
"""

ABSENCES_WITH_PLACEMENT = f"""WITH {_CLEANED_CTES}
SELECT absent.row_index, absent.child, mis_start_dt, episode.row_index AS episode_row_index, place,
    (mis_start_dt - decom_dt)::INT AS days_in_placement
FROM absent LEFT JOIN episode
    ON episode.child = absent.child AND decom_dt <= mis_start_dt AND coalesce(date_ceased_dt > mis_start_dt, true)
QUALIFY row_number() OVER (PARTITION BY absent.row_index ORDER BY decom_dt DESC, episode.row_index) = 1
"""

PLACEMENT_MOVES = f"""WITH {_CLEANED_CTES},
    daily AS (
        SELECT child, decom_dt, arg_min(place, row_index) AS place FROM episode
        WHERE child IS NOT NULL AND place IS NOT NULL AND decom_dt IS NOT NULL GROUP BY child, decom_dt),
    step AS (
        SELECT child, place AS from_place, lead(place) OVER (PARTITION BY child ORDER BY decom_dt) AS to_place
        FROM daily),
    kind AS (SELECT DISTINCT place FROM care_episodes WHERE place IS NOT NULL),
    grid AS (SELECT place AS from_place, unnest((SELECT list(place) FROM kind)) AS to_place FROM kind)
SELECT from_place, to_place, count(child) FILTER (from_place <> to_place) AS moves
FROM grid LEFT JOIN step USING (from_place, to_place) GROUP BY from_place, to_place
"""

# Merge overlapping or touching episodes into care periods by keeping only their outermost start and end dates.
YEAR_END_CENSUS = f"""
WITH stay AS (
    SELECT DISTINCT authority, child, decom_dt AS begins, coalesce(date_ceased_dt, 'infinity'::DATE) AS ends
    FROM (SELECT *, {_parse_date_sql("decom")}, {_parse_date_sql("date_ceased")} FROM care_episodes)
    WHERE authority IS NOT NULL AND child IS NOT NULL AND begins <= ends),
turn AS (
    SELECT authority, child, begins AS day, 1 AS change FROM stay AS own WHERE NOT EXISTS (
        FROM stay WHERE (authority, child) = (own.authority, own.child) AND begins < own.begins AND ends >= own.begins)
    UNION
    SELECT authority, child, ends, -1 FROM stay AS own WHERE isfinite(ends) AND NOT EXISTS (
        FROM stay WHERE (authority, child) = (own.authority, own.child) AND begins <= own.ends AND ends > own.ends)),
dated AS (SELECT *, year(day) + (month(day) > 3)::INT AS year FROM turn),
span AS (SELECT authority, unnest(range(min(year), 2015))::INT AS collection_year FROM dated GROUP BY authority)
SELECT authority, collection_year, count(*) FILTER (year = collection_year AND change = 1) AS started,
    count(*) FILTER (year = collection_year AND change = -1) AS ceased,
    (sum(change) FILTER (year <= collection_year))::BIGINT AS in_care
FROM span JOIN dated USING (authority) GROUP BY ALL
"""
