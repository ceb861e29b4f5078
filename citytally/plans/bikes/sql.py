"""DuckDB SQL equivalents of the bike-share queries."""


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"'^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'"
    parsed = f"try_strptime(left({column}, 19), '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN regexp_matches({column}, {pattern}) AND {column} >= '0001' THEN {parsed} END"


_TRIPS_CTE = f"""
WITH trips AS (
    SELECT *, {_parse_timestamp_sql("starttime")} AS started_at, {_parse_timestamp_sql("stoptime")} AS stopped_at
    FROM bike_trips WHERE started_at IS NOT NULL
)"""

_EVENTS_CTE = """
WITH log AS (
    SELECT *, if(event_kind = 'undock', 1, -1) AS change
    FROM dock_events WHERE event_time IS NOT NULL AND event_kind IN ('undock', 'dock')
), levels AS (
    SELECT *, (sum(change) OVER (ORDER BY event_time, line_no))::BIGINT AS level FROM log
)"""

HOUR_HISTOGRAM = f"""{_TRIPS_CTE}
SELECT hour(started_at)::INT AS hour_of_day, count(*) AS trips FROM trips GROUP BY ALL
"""

WEEKDAY_HISTOGRAM = f"""{_TRIPS_CTE}, cells AS (
    SELECT (isodow(started_at) - 1)::INT AS day_of_week, hour(started_at)::INT AS hour_of_day,
        count(*) AS trips
    FROM trips GROUP BY ALL
)
SELECT *, (sum(trips) OVER (PARTITION BY day_of_week))::BIGINT AS weekday_trips FROM cells
"""

FIRST_RIDE_PER_DAY = f"""{_TRIPS_CTE}
SELECT
    started_at::DATE AS ride_date,
    line_no,
    starttime,
    nullif(stoptime, '') AS stoptime,
    start_station_id,
    nullif(start_station_name, '') AS start_station_name,
    end_station_id,
    nullif(end_station_name, '') AS end_station_name,
    bikeid,
    nullif(usertype, '') AS usertype,
    gender
FROM trips
QUALIFY row_number() OVER (PARTITION BY started_at::DATE ORDER BY started_at, line_no) = 1
"""

TIMED_TRIPS = f"""{_TRIPS_CTE}
SELECT line_no, started_at, stopped_at, bikeid, start_station_id, end_station_id
FROM trips WHERE stopped_at IS NOT NULL
"""

PEAK_FROM_EVENTS = f"""{_EVENTS_CTE}
SELECT greatest(max(level), 0) AS peak FROM levels
"""

PEAK_FROM_INTERVALS = f"""{_TRIPS_CTE}, changes AS (
    SELECT unnest([started_at, stopped_at]) AS instant, unnest([1, -1]) AS change
    FROM trips WHERE stopped_at > started_at
)
SELECT coalesce(max(level), 0)::BIGINT AS peak
FROM (SELECT sum(change) OVER (ORDER BY instant) AS level FROM changes)
"""

DAILY_PEAK_LOAD = f"""{_EVENTS_CTE}
SELECT
    event_time::DATE AS event_date,
    first(level - change ORDER BY event_time, line_no) AS opening,
    greatest(opening, max(level)) AS peak,
    last(level ORDER BY event_time, line_no) AS closing
FROM levels GROUP BY event_date
"""

STATION_COUNTS = """
SELECT station, count(*) AS trips
FROM (SELECT unnest([start_station_name, end_station_name]) AS station FROM bike_trips)
WHERE station <> ''
GROUP BY station
"""

BUSY_STATIONS = f"{STATION_COUNTS} HAVING count(*) > 1000"

STATION_PAIR_COUNTS = """
SELECT
    least(start_station_name, end_station_name) AS station_a,
    greatest(start_station_name, end_station_name) AS station_b,
    count(*) AS trips
FROM bike_trips WHERE start_station_name <> '' AND end_station_name <> ''
GROUP BY ALL
"""

TOP_STATION_PER_GENDER = """
SELECT ['Unknown', 'Male', 'Female'][gender + 1] AS gender_label, start_station_name AS station,
    count(*) AS trips
FROM bike_trips
WHERE usertype = 'Subscriber' AND gender BETWEEN 0 AND 2 AND start_station_name <> ''
GROUP BY gender, start_station_name
QUALIFY row_number() OVER (PARTITION BY gender ORDER BY count(*) DESC, start_station_name) = 1
"""

RIDES_FROM_EVENTS = f"""{_EVENTS_CTE}
SELECT
    line_no AS undock_line_no,
    bikeid,
    event_time AS started_at,
    lead(event_time) OVER bike AS stopped_at,
    station_id AS start_station_id,
    lead(station_id) OVER bike AS end_station_id
FROM log WHERE bikeid IS NOT NULL
WINDOW bike AS (PARTITION BY bikeid ORDER BY event_time, line_no)
QUALIFY event_kind = 'undock' AND lead(event_kind) OVER bike = 'dock'
"""

BIKE_RELOCATIONS = f"""{_TRIPS_CTE}, distinct_trips AS (
    SELECT * FROM trips WHERE bikeid IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY bikeid, started_at)
), neighbours AS (
    SELECT
        bikeid,
        lag(end_station_id) OVER (PARTITION BY bikeid ORDER BY started_at) AS from_station_id,
        start_station_id AS to_station_id
    FROM distinct_trips
)
SELECT from_station_id, to_station_id, count(*) AS moves, count(DISTINCT bikeid) AS bikes
FROM neighbours WHERE from_station_id <> to_station_id
GROUP BY ALL
"""

STATION_DAILY_NEEDS = f"""{_EVENTS_CTE}, balances AS (
    SELECT station_id, event_time::DATE AS event_date, change, sum(change) OVER (
        PARTITION BY station_id, event_time::DATE ORDER BY event_time, line_no
    ) AS balance
    FROM log WHERE station_id IS NOT NULL
)
SELECT
    station_id,
    event_date,
    greatest(max(balance), 0)::BIGINT AS bikes_needed,
    greatest(max(-balance), 0)::BIGINT AS free_docks_needed,
    sum(change)::BIGINT AS net_outflow
FROM balances GROUP BY ALL
"""

RIDE_FEED_AGREEMENT = f"""
SELECT
    started_at::DATE AS ride_date,
    count(*) FILTER (is_trip AND is_logged) AS in_both,
    count(*) FILTER (is_logged IS NULL) AS only_in_trips,
    count(*) FILTER (is_trip IS NULL) AS only_in_log
FROM (SELECT DISTINCT bikeid, started_at, stopped_at, true AS is_trip FROM ({TIMED_TRIPS}))
FULL JOIN (
    SELECT DISTINCT bikeid, started_at, stopped_at, true AS is_logged FROM ({RIDES_FROM_EVENTS})
) USING (bikeid, started_at, stopped_at)
WHERE bikeid IS NOT NULL
GROUP BY ALL
"""

ARRIVAL_OUTCOMES = r"""
WITH parsed AS (
    SELECT arrived_at, CASE
        WHEN regexp_full_match(starttime, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(starttime, '%m/%d/%Y %H:%M')
        WHEN regexp_matches(starttime, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND starttime >= '0001'
            THEN try_strptime(starttime[:19], '%Y-%m-%d %H:%M:%S')
    END AS started_at
    FROM trip_arrivals
), judged AS (
    SELECT arrived_at::DATE AS arrival_date, CASE
        WHEN started_at IS NULL THEN 'unreadable'
        WHEN started_at > arrived_at THEN 'implausible'
        WHEN date_trunc('second', arrived_at) > started_at + INTERVAL 30 DAY THEN 'implausible'
        WHEN arrived_at >= started_at::DATE + INTERVAL 30 HOUR THEN 'late'
        ELSE 'on_time'
    END AS outcome
    FROM parsed
)
SELECT
    arrival_date,
    count(*) AS records,
    count(*) FILTER (outcome = 'on_time') AS on_time,
    count(*) FILTER (outcome = 'late') AS late,
    count(*) FILTER (outcome = 'implausible') AS implausible,
    count(*) FILTER (outcome = 'unreadable') AS unreadable
FROM judged GROUP BY arrival_date
"""
