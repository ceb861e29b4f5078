"""DuckDB SQL equivalents of the school queries."""

from citytally.functions.sql import trim_sql

_SCHOOLS_CTE = r"""
WITH lines AS (
    SELECT
        line_no,
        [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM school_directory
    WHERE file_line > 1 AND regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){58}')
), schools AS (
    SELECT
        line_no,
        fields[1] AS dbn,
        fields[2] AS school_name,
        fields[3] AS boro,
        fields[11] AS bus,
        fields[12] AS subway,
        TRY_CAST(regexp_extract(fields[18], '^\d{1,9}$') AS INT) AS total_students
    FROM lines
), scores AS (
    SELECT dbn, TRY_CAST(test_takers AS INT) AS takers, TRY_CAST(math_avg AS INT) AS score
    FROM sat_results
    WHERE regexp_full_match(test_takers, '\d{1,6}') AND regexp_full_match(math_avg, '\d{1,6}')
), pairs AS (
    SELECT * FROM schools JOIN scores USING (dbn)
)"""

_WEIGHTED_MEAN = """
    sum(takers)::BIGINT AS test_takers,
    (sum(takers::BIGINT * score) // nullif(sum(takers), 0))::INT AS math_score"""

BOROUGH_MATH_SCORES = f"""{_SCHOOLS_CTE}
SELECT boro, {_WEIGHTED_MEAN} FROM pairs WHERE total_students > 500 GROUP BY boro
"""

BUS_ROUTE_MATH_SCORES = f"""{_SCHOOLS_CTE}
SELECT bus_route, {_WEIGHTED_MEAN}
FROM (SELECT *, unnest(string_split(bus, ', ')) AS bus_route FROM pairs WHERE bus <> 'N/A')
GROUP BY bus_route
"""

SUBWAY_MATH_SCORES = f"""{_SCHOOLS_CTE}
SELECT subway_entry, {_WEIGHTED_MEAN}
FROM (
    SELECT *, unnest(string_split(subway, ' ; ')) AS subway_entry FROM pairs WHERE subway <> 'N/A'
)
GROUP BY subway_entry
"""

SCHOOL_SCORE_JOIN = f"""{_SCHOOLS_CTE}
SELECT line_no, dbn, boro, total_students, takers AS test_takers, score AS math_avg FROM pairs
"""

SCHOOLS_OF_KNOWN_SIZE = f"""{_SCHOOLS_CTE}
SELECT
    line_no,
    nullif(dbn, '') AS dbn,
    nullif(school_name, '') AS school_name,
    nullif(boro, '') AS boro,
    nullif(nullif(bus, ''), 'N/A') AS bus,
    nullif(nullif(subway, ''), 'N/A') AS subway,
    total_students
FROM schools WHERE total_students IS NOT NULL
"""

SCHOOL_DIRECTORY_AUDIT = """
SELECT
    file_name,
    CASE
        WHEN file_line <= 1 THEN 'header'
        WHEN csv_line = '' THEN 'empty'
        WHEN regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){1,57}') THEN 'too_short'
        WHEN regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){58}') THEN 'parsed'
        WHEN regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'too_long'
        ELSE 'bad_quoting'
    END AS outcome,
    count(*) AS lines
FROM school_directory GROUP BY ALL
"""

NUMBERED_LINES = rf"""
WITH files AS (
    SELECT
        file_name,
        regexp_extract_all(
            string_agg(csv_line || chr(10), '' ORDER BY line_no), '([^\r\n]*)(\r\n|\r|\n)', 1
        ) AS lines
    FROM school_directory GROUP BY file_name
)
SELECT file_name, line_index, {trim_sql("line")} AS line_text
FROM (SELECT file_name, unnest(range(len(lines))) AS line_index, unnest(lines) AS line FROM files)
"""
