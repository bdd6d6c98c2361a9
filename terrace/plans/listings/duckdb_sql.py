"""DuckDB SQL equivalents of the listings queries, run against views named after the input tables."""

from terrace.plans.duckdb_fragments import elements, json_count, json_object, json_typed

# The twenty attributes that the cleaned tables keep by default, with their SQL types.
_CONFIGURED = {
    "name": "VARCHAR",
    "ageString": "VARCHAR",
    "ageGroup": "VARCHAR",
    "sex": "VARCHAR",
    "breedPrimary": "VARCHAR",
    "breedString": "VARCHAR",
    "coatLength": "VARCHAR",
    "sizeGroup": "VARCHAR",
    "indoorOutdoor": "VARCHAR",
    "activityLevel": "VARCHAR",
    "newPeopleReaction": "VARCHAR",
    "pictureThumbnailUrl": "VARCHAR",
    "pictureCount": "BIGINT",
    "isAdoptionPending": "BOOLEAN",
    "isSpecialNeeds": "BOOLEAN",
    "isCatsOk": "BOOLEAN",
    "isDogsOk": "BOOLEAN",
    "isKidsOk": "BOOLEAN",
    "isHouseTrained": "BOOLEAN",
    "updatedDate": "VARCHAR",
}
_CONFIGURED_COLUMNS = ["id", *(f"attributes_{name.lower()}" for name in _CONFIGURED)]


def _landed_attribute(name: str) -> str:
    path = f"$.attributes.{name}"
    sql_type = _CONFIGURED[name]
    return (
        json_count("doc", path)
        if sql_type == "BIGINT"
        else json_typed("doc", path, sql_type, sql_type)
    )


def _as_number(name: str) -> str:
    value = f"(doc ->> '$.attributes.{name}')"
    json_type = f"json_type(doc, '$.attributes.{name}')"
    return rf"""
        CASE
            WHEN {json_type} = 'BOOLEAN' THEN ({value} = 'true')::DOUBLE
            WHEN regexp_full_match({value}, '[\s\d.eE+-]+') AND isfinite(try_cast({value} AS DOUBLE))
                THEN try_cast({value} AS DOUBLE)
            ELSE 0
        END"""


STORED_ATTRIBUTES = ", ".join(
    f"attributes.{name} AS attributes_{name.lower()}" for name in _CONFIGURED
)
_LANDED_ATTRIBUTES = ", ".join(
    f"{_landed_attribute(name)} AS attributes_{name.lower()}" for name in _CONFIGURED
)

STORED = """
    snapshot AS (SELECT * FROM listing_records QUALIFY record_no = min(record_no) OVER (PARTITION BY run_at, id)),
    listing AS (SELECT * FROM snapshot WHERE id IS NOT NULL QUALIFY run_at = max(run_at) OVER (PARTITION BY id)),
    cat AS (SELECT id, attributes.* FROM listing)
"""

LANDED = f"""
    page AS (
        SELECT *, NOT coalesce(http_status < 400 AND content IS NOT NULL, false) AS bad
        FROM (SELECT * EXCLUDE (body), {json_object("body")} AS content FROM listing_pages)),
    landed AS (SELECT page_id, run_at, shelter_id, page_no, {elements("content", "$.data")} FROM page),
    offline AS (SELECT record_no, {json_object("raw_json")} AS doc FROM listing_fallback WHERE doc IS NOT NULL),
    crawl AS (
        SELECT run_at, shelter_id, min(page_no) FILTER (bad) AS first_bad, arg_min(bad, page_no) AS mock
        FROM page GROUP BY ALL),
    given AS (
        SELECT *, doc ->> '$.id' AS id FROM (
            SELECT run_at, shelter_id, 'live' AS source, page_no, page_position::BIGINT AS page_position, doc
            FROM landed JOIN crawl USING (run_at, shelter_id) WHERE first_bad IS NULL OR page_no < first_bad
            UNION ALL
            SELECT run_at, shelter_id, 'mock', 0, record_no, doc FROM crawl JOIN offline ON mock))
"""

SERVED_FROM_PAGES = f"""WITH {LANDED}
SELECT id, {_LANDED_ATTRIBUTES}, source, run_at FROM given WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_at DESC, shelter_id, page_no, page_position) = 1
"""

EXTRACTED_RECORDS = f"""WITH {LANDED}
SELECT run_at, shelter_id, row_number() OVER (PARTITION BY run_at, shelter_id ORDER BY page_no, page_position) AS seq,
    source, id, doc ->> '$.attributes.name' AS name, doc::VARCHAR AS raw_json
FROM given
"""

NEWEST_RUN = """
SELECT record_no, run_at, id, attributes.name, attributes.descriptionText AS description,
    attributes.pictureCount AS picture_count, attributes.isCatsOk AS is_cats_ok, attributes.qualities,
    relationships.site.town
FROM listing_records QUALIFY run_at = max(run_at) OVER ()
"""

CLEANED_RUNS = (
    f"WITH {STORED} SELECT record_no, run_at, id, {STORED_ATTRIBUTES} FROM snapshot"
)

SERVED_FROM_RECORDS = f"""WITH {STORED}
SELECT id, run_at, {STORED_ATTRIBUTES}, to_json(attributes.qualities)::VARCHAR AS attributes_qualities,
    to_json(relationships.carers.data)::VARCHAR AS relationships_carers_data
FROM listing
"""

REFRESH_OUTCOMES = f"""WITH {LANDED},
    present AS (SELECT * FROM crawl QUALIFY run_at = min(run_at) OVER ()),
    aged AS (
        SELECT shelter_id, (epoch_us((SELECT min(run_at) FROM crawl)) - epoch_us(max(run_at))) / 3600e6 AS age_hours,
            count(run_at) AS stored
        FROM (SELECT shelter_id, run_at FROM listing_records UNION ALL SELECT shelter_id, NULL FROM present)
        GROUP BY shelter_id),
    shelter AS (
        SELECT shelter_id, age_hours,
            CASE WHEN stored = 0 THEN 'missing' WHEN age_hours > 24 THEN 'stale' ELSE 'fresh' END AS status
        FROM aged),
    reloaded AS (
        SELECT shelter_id, id, source FROM given JOIN present USING (run_at, shelter_id) JOIN shelter USING (shelter_id)
        WHERE status <> 'fresh' AND id IS NOT NULL),
    held AS (
        SELECT shelter_id, count(DISTINCT id) AS ids, max(source) AS source
        FROM (SELECT * FROM reloaded UNION ALL SELECT shelter_id, id, NULL FROM listing_records) GROUP BY ALL)
SELECT shelter.*, if(status = 'fresh', 'skipped', coalesce(source, 'failed')) AS outcome, coalesce(ids, 0) AS listings
FROM shelter LEFT JOIN held USING (shelter_id)
"""

DASHBOARD_FIGURES = f"""WITH {STORED},
    flag AS (
        SELECT unnest(['isKidsOk', 'isCatsOk', 'isDogsOk', 'isHouseTrained', 'isSpecialNeeds']) AS label,
            unnest([isKidsOk, isCatsOk, isDogsOk, isHouseTrained, isSpecialNeeds]) AS holds
        FROM cat)
SELECT 'kpi' AS panel, 'total' AS label, count(*)::DOUBLE AS value FROM cat
UNION ALL SELECT 'kpi', 'breeds', count(DISTINCT breedPrimary) FROM cat
UNION ALL SELECT 'kpi', 'special_needs', count(*) FROM cat WHERE isSpecialNeeds
UNION ALL SELECT 'kpi', 'with_pictures', count(*) FROM cat WHERE pictureCount > 0
UNION ALL SELECT 'age', ageGroup, count(id)
    FROM (SELECT unnest(['Baby', 'Young', 'Adult', 'Senior']) AS ageGroup) LEFT JOIN cat USING (ageGroup) GROUP BY ALL
UNION ALL SELECT 'sex', coalesce(sex, 'Unknown'), 100 * count(*) / (SELECT count(*) FROM cat) FROM cat GROUP BY 2
UNION ALL (
    SELECT 'breed', breedPrimary, count(*) AS n FROM cat WHERE breedPrimary IS NOT NULL
    GROUP BY ALL ORDER BY n DESC, breedPrimary LIMIT 10)
UNION ALL SELECT 'activity', activityLevel, count(*) FROM cat WHERE activityLevel IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'flags', label, 100 * count(*) FILTER (holds) / count(*) FROM flag GROUP BY ALL
"""

ADULT_FEMALES = f"""WITH {STORED}
SELECT id, name, ageGroup AS age_group, sex, activityLevel AS activity_level, breedPrimary AS breed_primary
FROM cat WHERE ageGroup = 'Adult' AND sex = 'Female'
"""

FACET_VALUES = f"""WITH {STORED},
    choice AS (
        SELECT DISTINCT unnest(['ageGroup', 'sex', 'activityLevel']) AS facet,
            unnest([ageGroup, sex, activityLevel]) AS value
        FROM cat)
SELECT *, (row_number() OVER (PARTITION BY facet ORDER BY value))::INT AS place FROM choice WHERE value IS NOT NULL
"""

FACET_CUBE = f"""WITH {STORED},
    options AS (
        SELECT list_distinct(list(ageGroup)) AS ages, list_distinct(list(sex)) AS sexes,
            list_distinct(list(activityLevel)) AS levels
        FROM (SELECT ageGroup, sex, activityLevel FROM cat UNION ALL SELECT 'All', 'All', 'All')),
    choice AS (
        SELECT a, s, unnest(levels) AS l
        FROM (SELECT *, unnest(sexes) AS s FROM (SELECT *, unnest(ages) AS a FROM options)))
SELECT a AS age_group, s AS sex, l AS activity_level, count(id) AS total, count(DISTINCT breedPrimary) AS breeds,
    count(*) FILTER (isSpecialNeeds) AS special_needs, count(*) FILTER (pictureCount > 0) AS with_pictures
FROM choice LEFT JOIN cat ON a IN ('All', ageGroup) AND s IN ('All', cat.sex) AND l IN ('All', activityLevel)
GROUP BY a, s, l
"""

RUN_AUDIT = f"""WITH {LANDED},
    crawls AS (
        SELECT run_at, count(*) AS crawls, count(*) FILTER (mock) AS mock_crawls,
            count(first_bad) FILTER (NOT mock) AS cut_crawls
        FROM crawl GROUP BY ALL),
    seen AS (
        SELECT run_at, source, id,
            run_at > min(run_at) OVER (PARTITION BY id)
                OR EXISTS (SELECT 1 FROM listing_records stored WHERE stored.id = given.id) AS known
        FROM given)
SELECT crawls.*, count(source) AS received, count(source) - count(id) AS without_id,
    count(id) - count(DISTINCT id) AS duplicates, count(DISTINCT id) FILTER (known) AS replaced,
    count(DISTINCT id) FILTER (NOT known) AS inserted
FROM crawls LEFT JOIN seen USING (run_at) GROUP BY ALL
"""

FEED_FRESHNESS = f"""WITH {LANDED},
    shelter AS (SELECT shelter_id, max(run_at) FILTER (NOT mock) AS last_live_at FROM crawl GROUP BY ALL),
    aged AS (
        SELECT *, (epoch_us((SELECT max(run_at) FROM crawl)) - epoch_us(last_live_at)) / 3600e6 AS age_hours
        FROM shelter)
SELECT *, CASE WHEN age_hours IS NULL THEN 'missing' WHEN age_hours > 24 THEN 'stale' ELSE 'fresh' END AS status
FROM aged
"""

FIELD_DRIFT = f"""WITH RECURSIVE {LANDED},
    node AS (
        SELECT run_at, page_id, page_position, '' AS path, doc FROM landed WHERE json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT run_at, page_id, page_position, path || '_' || unnest(json_keys(doc)), unnest(json_extract(doc, '$.*'))
        FROM node WHERE json_type(doc) = 'OBJECT'),
    found AS (
        SELECT run_at, translate(lower(path[2:]), '. ', '__') AS field, count(DISTINCT (page_id, page_position)) AS n
        FROM node WHERE json_type(doc) NOT IN ('OBJECT', 'NULL') GROUP BY ALL),
    wanted AS (
        SELECT DISTINCT run_at, true AS configured,
            unnest({_CONFIGURED_COLUMNS}) AS field
        FROM page)
SELECT run_at, field, coalesce(n, 0) AS records,
    CASE WHEN configured IS NULL THEN 'dropped' WHEN n IS NULL THEN 'missing' ELSE 'kept' END AS state
FROM found FULL JOIN wanted USING (run_at, field)
"""

RUN_CHANGES = f"""WITH {STORED},
    run AS (SELECT run_at, lead(run_at) OVER (ORDER BY run_at) AS next_at FROM listing_records GROUP BY run_at),
    fields AS (SELECT run_at, id, shelter_id, attributes.* FROM snapshot WHERE id IS NOT NULL),
    later AS (
        SELECT run_at, id, shelter_id, struct_pack(*COLUMNS(* EXCLUDE (run_at, id, shelter_id))) AS content
        FROM fields),
    earlier AS (SELECT next_at AS run_at, id, shelter_id, content FROM later JOIN run USING (run_at))
SELECT run_at, id,
    CASE WHEN earlier.id IS NULL THEN 'new' WHEN later.id IS NULL THEN 'gone' ELSE 'changed' END AS change,
    coalesce(later.shelter_id, earlier.shelter_id) AS shelter_id
FROM later FULL JOIN earlier USING (run_at, id)
WHERE run_at > (SELECT min(run_at) FROM run) AND later.content IS DISTINCT FROM earlier.content
"""

FLAT_RECORDS = f"""
SELECT record_no, run_at, shelter_id, type, id, {STORED_ATTRIBUTES},
    attributes.descriptionText AS attributes_descriptiontext, attributes.qualities AS attributes_qualities,
    relationships.site.town AS relationships_site_town, relationships.site.postalCode AS relationships_site_postalcode,
    relationships.carers.data AS relationships_carers_data
FROM listing_records
"""

HISTORY = f"""WITH {LANDED}
SELECT 'stored' AS source, run_at, shelter_id, record_no, NULL::INT AS page_no, id, attributes.name FROM listing_records
UNION ALL SELECT 'pages', run_at, shelter_id, NULL, page_no, doc ->> '$.id', doc ->> '$.attributes.name' FROM landed
UNION ALL SELECT 'fallback', NULL, NULL, record_no, NULL, doc ->> '$.id', doc ->> '$.attributes.name' FROM offline
"""

UPDATE_AGES = rf"""WITH {STORED}
SELECT id, run_at,
    CASE WHEN regexp_full_match(
            attributes.updatedDate, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(attributes.updatedDate AS TIMESTAMPTZ) END AS updated_at,
    (epoch_us(run_at) - epoch_us(updated_at)) // 86400000000 AS days_since_update
FROM listing
"""

COERCED_NUMBERS = f"""WITH {LANDED}
SELECT page_id, page_position, doc ->> '$.id' AS id, {_as_number("pictureCount")} AS picture_count,
    {_as_number("isSpecialNeeds")} AS is_special_needs, {_as_number("isKidsOk")} AS is_kids_ok,
    {_as_number("isCatsOk")} AS is_cats_ok, {_as_number("isDogsOk")} AS is_dogs_ok,
    {_as_number("isHouseTrained")} AS is_house_trained
FROM landed
"""

RELISTED_GROUPS = """
WITH RECURSIVE
    showing AS (
        SELECT DISTINCT id, attributes.pictureThumbnailUrl AS url FROM listing_records
        WHERE id IS NOT NULL AND attributes.pictureCount > 0 AND attributes.pictureThumbnailUrl <> ''),
    reach(id, reached) AS (
        SELECT DISTINCT id, id FROM listing_records WHERE id IS NOT NULL
        UNION
        SELECT b.id, reached FROM reach JOIN showing a USING (id) JOIN showing b USING (url) WHERE reached < b.id),
    grouped AS (SELECT id, min(reached) AS group_id FROM reach GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
"""

DATA_SOURCES = f"""WITH {LANDED}
SELECT shelter_id, arg_max(source, given.run_at) AS source, max(given.run_at) AS updated_at,
    coalesce(arg_max(source, given.run_at) = 'mock', false) AS showing_sample
FROM (SELECT DISTINCT shelter_id FROM page) LEFT JOIN given USING (shelter_id) GROUP BY shelter_id
"""
