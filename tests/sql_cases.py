"""Map each query that can be expressed in SQL to its reference SQL."""

from citytally.plans.bikes import queries as bikes
from citytally.plans.bikes import sql as bikes_sql
from citytally.plans.census import queries as census
from citytally.plans.census import sql as census_sql
from citytally.plans.complaints import queries as complaints
from citytally.plans.complaints import sql as complaints_sql
from citytally.plans.mail import queries as mail
from citytally.plans.mail import sql as mail_sql
from citytally.plans.parking import queries as parking
from citytally.plans.parking import sql as parking_sql
from citytally.plans.sales import queries as sales
from citytally.plans.sales import sql as sales_sql
from citytally.plans.schools import queries as schools
from citytally.plans.schools import sql as schools_sql
from citytally.plans.text import queries as text
from citytally.plans.text import sql as text_sql
from citytally.plans.transit import queries as transit
from citytally.plans.transit import sql as transit_sql
from citytally.streaming import queries as streaming
from citytally.streaming import sql as streaming_sql

SQL_CASES = {
    parking.violation_trends: parking_sql.VIOLATION_TRENDS,
    parking.violation_trends_legacy: parking_sql.VIOLATION_TRENDS_LEGACY,
    parking.violation_trends_refresh: parking_sql.VIOLATION_TRENDS,
    parking.report_total: parking_sql.REPORT_TOTAL,
    parking.legacy_report_changes: parking_sql.LEGACY_REPORT_CHANGES,
    parking.top_rising_segments: parking_sql.TOP_RISING_SEGMENTS,
    parking.address_range_join: parking_sql.ADDRESS_RANGE_JOIN,
    parking.clean_violations: parking_sql.CLEAN_VIOLATIONS,
    parking.distinct_ticket_addresses: parking_sql.DISTINCT_TICKET_ADDRESSES,
    parking.street_ticket_counts: parking_sql.STREET_TICKET_COUNTS,
    parking.ticket_match_audit: parking_sql.TICKET_MATCH_AUDIT,
    parking.unmatched_street_suggestions: parking_sql.UNMATCHED_STREET_SUGGESTIONS,
    parking.uncovered_blocks: parking_sql.UNCOVERED_BLOCKS,
    parking.repeated_summonses: parking_sql.REPEATED_SUMMONSES,
    parking.county_code_lookup: parking_sql.COUNTY_CODE_LOOKUP,
    parking.classify_numeric: parking_sql.CLASSIFY_NUMERIC,
    parking.street_segment_index: parking_sql.STREET_SEGMENT_INDEX,
    parking.street_segment_pages: parking_sql.STREET_SEGMENT_PAGES,
    parking.overlapping_segments: parking_sql.OVERLAPPING_SEGMENTS,
    sales.sales_summary: sales_sql.SALES_SUMMARY,
    sales.products_bought_together: sales_sql.PRODUCT_PAIRS,
    sales.customer_runs: sales_sql.CUSTOMER_RUNS,
    sales.product_revenue_trends: sales_sql.PRODUCT_REVENUE_TRENDS,
    sales.typed_purchases: sales_sql.TYPED_PURCHASES,
    sales.sorted_purchases: sales_sql.SORTED_PURCHASES,
    sales.first_purchases: sales_sql.FIRST_PURCHASES,
    complaints.complaints_report: complaints_sql.COMPLAINTS_REPORT,
    complaints.complaints_report_positional: complaints_sql.COMPLAINTS_REPORT_POSITIONAL,
    complaints.top_companies_per_product: complaints_sql.TOP_COMPANIES_PER_PRODUCT,
    complaints.company_complaint_trends: complaints_sql.COMPANY_COMPLAINT_TRENDS,
    complaints.complaints_upsert: complaints_sql.LATEST_COMPLAINTS,
    complaints.csv_round_trip: complaints_sql.COMPLAINTS_FROM_CSV,
    bikes.hour_histogram: bikes_sql.HOUR_HISTOGRAM,
    bikes.weekday_histogram: bikes_sql.WEEKDAY_HISTOGRAM,
    bikes.first_ride_per_day: bikes_sql.FIRST_RIDE_PER_DAY,
    bikes.peak_from_events: bikes_sql.PEAK_FROM_EVENTS,
    bikes.peak_from_intervals: bikes_sql.PEAK_FROM_INTERVALS,
    bikes.daily_peak_load: bikes_sql.DAILY_PEAK_LOAD,
    bikes.station_counts: bikes_sql.STATION_COUNTS,
    bikes.busy_stations: bikes_sql.BUSY_STATIONS,
    bikes.station_pair_counts: bikes_sql.STATION_PAIR_COUNTS,
    bikes.top_station_per_gender: bikes_sql.TOP_STATION_PER_GENDER,
    bikes.rides_from_events: bikes_sql.RIDES_FROM_EVENTS,
    bikes.bike_relocations: bikes_sql.BIKE_RELOCATIONS,
    bikes.station_daily_needs: bikes_sql.STATION_DAILY_NEEDS,
    bikes.ride_feed_agreement: bikes_sql.RIDE_FEED_AGREEMENT,
    bikes.ride_arrival_audit: bikes_sql.ARRIVAL_OUTCOMES,
    mail.reciprocal_pairs: mail_sql.RECIPROCAL_PAIRS,
    mail.directed_pairs: mail_sql.DIRECTED_PAIRS,
    mail.email_names: mail_sql.EMAIL_NAMES,
    mail.social_triangles: mail_sql.SOCIAL_TRIANGLES,
    mail.mail_circles: mail_sql.MAIL_CIRCLES,
    mail.mail_hops: mail_sql.MAIL_HOPS,
    mail.element_counts: mail_sql.ELEMENT_COUNTS,
    mail.mail_reply_times: mail_sql.MAIL_REPLY_TIMES,
    schools.borough_math_scores: schools_sql.BOROUGH_MATH_SCORES,
    schools.bus_route_math_scores: schools_sql.BUS_ROUTE_MATH_SCORES,
    schools.subway_math_scores: schools_sql.SUBWAY_MATH_SCORES,
    schools.school_score_join: schools_sql.SCHOOL_SCORE_JOIN,
    schools.csv_lenient_scan: schools_sql.SCHOOLS_OF_KNOWN_SIZE,
    schools.school_directory_audit: schools_sql.SCHOOL_DIRECTORY_AUDIT,
    schools.text_scan: schools_sql.NUMBERED_LINES,
    transit.delayed_lines: transit_sql.DELAYED_LINES,
    transit.expand_status: transit_sql.EXPANDED_STATUS,
    transit.delay_episodes: transit_sql.DELAY_EPISODES,
    text.word_count: text_sql.WORD_COUNT,
    text.word_count_regex: text_sql.WORD_COUNT_REGEX,
    text.word_count_spaces: text_sql.WORD_COUNT_SPACES,
    text.top_words: text_sql.TOP_WORDS,
    text.most_used_word: text_sql.MOST_USED_WORD,
    text.text_stats: text_sql.TEXT_STATS,
    text.sentence_tokens: text_sql.SENTENCE_TOKENS,
    text.extract_keywords: text_sql.KEYWORDS,
    text.extract_keywords_legacy: text_sql.KEYWORDS_WITH_TRAILING_STOPWORDS,
    text.top_keywords: text_sql.TOP_KEYWORDS,
    text.word_difference: text_sql.WORD_DIFFERENCE,
    text.word_difference_exact_case: text_sql.WORD_DIFFERENCE_EXACT_CASE,
    census.csv_infer_scan: census_sql.CENSUS_COLUMN_PROFILE,
    census.census_features: census_sql.CENSUS_FEATURES,
    streaming.stream_ingest_trips: streaming_sql.INGESTED_TRIPS,
    streaming.stream_hour_histogram: streaming_sql.HOUR_HISTOGRAM,
    streaming.stream_first_ride_per_day: streaming_sql.FIRST_RIDE_PER_DAY,
    streaming.stream_bike_whereabouts: streaming_sql.CURRENT_BIKE_STATUS,
    streaming.stream_peak_from_events: streaming_sql.PEAK_FROM_EVENTS,
    streaming.stream_peak_from_intervals: streaming_sql.PEAK_FROM_INTERVALS,
    streaming.stream_sales_summary: streaming_sql.SALES_SUMMARY,
    streaming.stream_segment_year_counts: streaming_sql.SEGMENT_YEAR_COUNTS,
    streaming.stream_line_status: streaming_sql.CURRENT_LINE_STATUS,
    streaming.stream_reciprocal_pairs: streaming_sql.RECIPROCAL_PAIRS,
}
