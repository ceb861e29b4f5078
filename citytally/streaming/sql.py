"""DuckDB reference queries for each stream's expected result after all rows have arrived.

Regardless of batching, the result matches the same logic applied to the full table.
"""

from citytally.plans.bikes import sql as bikes
from citytally.plans.mail import sql as mail
from citytally.plans.parking import sql as parking
from citytally.plans.sales import sql as sales
from citytally.plans.transit import sql as transit

INGESTED_TRIPS = bikes.TIMED_TRIPS
HOUR_HISTOGRAM = bikes.HOUR_HISTOGRAM
FIRST_RIDE_PER_DAY = bikes.FIRST_RIDE_PER_DAY
PEAK_FROM_EVENTS = bikes.PEAK_FROM_EVENTS
PEAK_FROM_INTERVALS = bikes.PEAK_FROM_INTERVALS
SALES_SUMMARY = sales.SALES_SUMMARY

SEGMENT_YEAR_COUNTS = f"""
SELECT
    physicalid,
    unnest([2015, 2016, 2017, 2018, 2019]) AS issue_year,
    unnest([count_2015, count_2016, count_2017, count_2018, count_2019]) AS tickets
FROM ({parking.VIOLATION_TRENDS})
"""

CURRENT_LINE_STATUS = f"""
SELECT * FROM ({transit.LINE_UPDATES})
QUALIFY row_number() OVER (PARTITION BY line_name ORDER BY scraped_at DESC, line_no DESC) = 1
"""

RECIPROCAL_PAIRS = f"SELECT name_a, name_b FROM ({mail.RECIPROCAL_PAIRS})"

CURRENT_BIKE_STATUS = """
SELECT bikeid, event_kind = 'undock' AS is_out, station_id, event_time AS last_seen_at
FROM dock_events
WHERE bikeid IS NOT NULL AND event_time IS NOT NULL AND event_kind IN ('undock', 'dock')
QUALIFY row_number() OVER (PARTITION BY bikeid ORDER BY event_time DESC, line_no DESC) = 1
"""
