"""DuckDB SQL equivalents of the flow queries, run against views named after the input tables."""

FLOW_CTES = """
    trip AS (
        SELECT * FROM trips WHERE origin <> destination
            AND origin IN (SELECT zone_code FROM zones) AND destination IN (SELECT zone_code FROM zones)),
    flow AS (SELECT origin, destination, count(*) AS trips FROM trip GROUP BY ALL),
    grid AS (SELECT zone_code AS origin, unnest((SELECT list(zone_code) FROM zones)) AS destination FROM zones),
    cell AS (SELECT grid.*, coalesce(trips, 0) AS trips FROM grid LEFT JOIN flow USING (origin, destination)),
    main AS (
        SELECT origin, destination FROM flow
        QUALIFY row_number() OVER (PARTITION BY origin ORDER BY trips DESC, destination) = 1)
"""

_SCAN_CTES = """
    checked AS (
        SELECT scan_id, ticket_id, origin, destination, count(*) AS copies,
            origin IN (SELECT zone_code FROM zones) AND destination IN (SELECT zone_code FROM zones) AS listed
        FROM trips GROUP BY scan_id, ticket_id, origin, destination),
    scan AS (
        SELECT *,
            CASE
                WHEN origin IS NULL OR destination IS NULL THEN 'null_zone'
                WHEN NOT listed THEN 'unknown_zone'
                WHEN ticket_id IS NOT NULL AND row_number() OVER (PARTITION BY ticket_id, listed ORDER BY scan_id) > 1
                    THEN 'duplicate_scan'
                WHEN origin = destination THEN 'same_zone'
                ELSE 'valid'
            END AS status
        FROM checked)
"""

MATRIX_CELLS = f"WITH {FLOW_CTES} SELECT * FROM cell"

VALIDATED_MATRIX = f"""WITH {FLOW_CTES}, {_SCAN_CTES}
SELECT origin, destination, count(*) FILTER (status = 'valid') AS trips,
    (coalesce(sum(copies), 0) - count(*) FILTER (status = 'valid'))::BIGINT AS rejected
FROM grid LEFT JOIN scan USING (origin, destination) GROUP BY origin, destination
"""

SCAN_STATUSES = f"WITH {_SCAN_CTES} SELECT scan_id, copies, status FROM scan"

ALL_TRIPS = "SELECT * FROM trips"

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
    count(*) = count({name}) AS passed FROM trips"""
    for name in (
        "scan_id",
        "origin",
        "destination",
        "started_at",
        "ended_at",
        "received_at",
    )
)

UPLOAD_DELAYS = """
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY channel) AS percentage FROM (
    SELECT coalesce(channel, 'unknown') AS channel,
        (timezone('UTC', received_at)::DATE - timezone('UTC', started_at)::DATE)::INT AS days_late,
        count(*) AS row_count
    FROM trips WHERE started_at IS NOT NULL GROUP BY ALL)
"""

DAILY_COUNTS = f"""WITH {FLOW_CTES}
SELECT timezone('UTC', started_at)::DATE AS trip_date, origin, destination, count(*) AS trips,
    max(if(received_at < TIMESTAMPTZ '2025-03-17 00:00:00+00', 1, 2)) AS last_load
FROM trip WHERE started_at IS NOT NULL GROUP BY ALL
"""

RANKED_FLOWS = """
SELECT origin, destination, count(*) AS trips, rank() OVER (ORDER BY count(*) DESC) AS flow_rank
FROM trips WHERE origin <> destination GROUP BY origin, destination
"""

_DISTRICTS = ["central", "east", "isles", "north", "south", "west"]
_DISTRICT_COLUMNS = ", ".join(
    f"count(*) FILTER (arrival = '{name}') AS {name}" for name in _DISTRICTS
)
DISTRICT_MATRIX = f"""WITH {FLOW_CTES},
    crossing AS (
        SELECT a.district AS origin, b.district AS arrival
        FROM trip JOIN zones a ON a.zone_code = trip.origin JOIN zones b ON b.zone_code = destination
        WHERE a.district <> b.district)
SELECT origin, {_DISTRICT_COLUMNS} FROM (SELECT unnest({_DISTRICTS}) AS origin) LEFT JOIN crossing USING (origin)
GROUP BY origin
"""

NORMALIZED_MATRIX = f"""WITH {FLOW_CTES}
SELECT *, 100 * trips / nullif(sum(trips) OVER (), 0) AS percentage,
    trips * sum(trips) OVER ()
        / nullif(sum(trips) OVER (PARTITION BY origin) * sum(trips) OVER (PARTITION BY destination), 0)
        AS location_quotient
FROM cell
"""

MATRIX_BY_TIME_OF_DAY = f"""WITH {FLOW_CTES},
    banded AS (
        SELECT origin, destination, hour(timezone('UTC', started_at)) AS h,
            CASE
                WHEN h BETWEEN 6 AND 9 THEN 'morning' WHEN h BETWEEN 10 AND 15 THEN 'midday'
                WHEN h BETWEEN 16 AND 18 THEN 'evening' ELSE 'night'
            END AS band
        FROM trip)
SELECT band, origin, destination, count(h) AS trips
FROM (SELECT unnest(['morning', 'midday', 'evening', 'night']) AS band, * FROM grid)
LEFT JOIN banded USING (band, origin, destination) GROUP BY ALL
"""

ZONE_BALANCE = f"""WITH {FLOW_CTES},
    totals AS (
        SELECT zone_code, zone_name, (SELECT count(*) FROM trip WHERE origin = zone_code) AS departures,
            (SELECT count(*) FROM trip WHERE destination = zone_code) AS arrivals
        FROM zones)
SELECT totals.*, arrivals - departures AS net_inflow, destination AS main_destination,
    rank() OVER (ORDER BY arrivals DESC) AS arrival_rank
FROM totals LEFT JOIN main ON origin = zone_code
"""

FLOW_MAP_LINES = f"""WITH {FLOW_CTES}
SELECT a.zone_code AS zone_a, b.zone_code AS zone_b, forth.trips AS trips_ab, back.trips AS trips_ba,
    a.x_km AS a_x, a.y_km AS a_y, b.x_km AS b_x, b.y_km AS b_y,
    sqrt((a_x - b_x) * (a_x - b_x) + (a_y - b_y) * (a_y - b_y)) AS km
FROM cell forth JOIN cell back ON back.origin = forth.destination AND back.destination = forth.origin
JOIN zones a ON a.zone_code = forth.origin JOIN zones b ON b.zone_code = forth.destination
WHERE zone_a < zone_b AND trips_ab + trips_ba > 0
"""

TRAVEL_AREAS = f"""WITH RECURSIVE {FLOW_CTES},
    link AS (SELECT * FROM main UNION SELECT destination, origin FROM main),
    reach(zone_code, reached) AS (
        SELECT zone_code, zone_code FROM zones
        UNION SELECT destination, reached FROM reach JOIN link ON origin = zone_code),
    member AS (SELECT zone_code, min(reached) AS area FROM reach GROUP BY ALL),
    contained AS (
        SELECT a.area, count(*) FILTER (a.area = b.area) / count(*) AS containment
        FROM trip JOIN member a ON a.zone_code = origin JOIN member b ON b.zone_code = destination GROUP BY a.area)
SELECT zone_code, area, count(*) OVER (PARTITION BY area) AS area_zones, containment
FROM member LEFT JOIN contained USING (area)
"""

CORRIDORS = """
SELECT origin, destination, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM trips WHERE origin <> destination GROUP BY origin, destination QUALIFY 500 * estimated_trips >= total_trips
"""

INFERRED_DESTINATIONS = """
WITH journey AS (
    SELECT scan_id, card_id, started_at, if(origin IN (SELECT zone_code FROM zones), origin, NULL) AS origin,
        coalesce(destination IN (SELECT zone_code FROM zones), false) AS arrives
    FROM (SELECT DISTINCT * FROM trips)
    QUALIFY ticket_id IS NULL OR scan_id = min(scan_id) OVER (PARTITION BY ticket_id)),
chained AS (
    SELECT *,
        card_id IS NOT NULL AND epoch_us(lead(started_at) OVER onward) - epoch_us(started_at) <= 86400e6 AS goes_on,
        lead(scan_id) OVER onward AS next_scan, lead(origin) OVER onward AS next_origin
    FROM journey WINDOW onward AS (PARTITION BY card_id ORDER BY started_at NULLS LAST, scan_id))
SELECT scan_id, card_id, origin, if(goes_on, next_scan, NULL) AS next_scan_id,
    if(goes_on AND next_origin <> origin, next_origin, NULL) AS inferred_destination
FROM chained WHERE origin IS NOT NULL AND NOT arrives
"""
