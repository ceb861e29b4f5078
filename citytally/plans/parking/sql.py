"""DuckDB SQL equivalents of the parking queries."""

from citytally.functions.sql import collapse_spaces_sql, five_year_slope

_HOUSE_NUMBER_PATTERN = "'[0-9]{1,18}(-[0-9]{1,18})*'"

_BOROCODE = """CASE
        WHEN violation_county IN ('NY', 'MN') THEN 1
        WHEN violation_county IN ('BX', 'BRONX') THEN 2
        WHEN violation_county IN ('BK', 'BKLYN', 'K', 'KING', 'KINGS') THEN 3
        WHEN violation_county IN ('Q', 'QN', 'QNS', 'QU', 'QUEEN') THEN 4
        WHEN violation_county IN ('R', 'RICHMOND', 'SI', 'ST') THEN 5
    END"""

_LEGACY_BOROCODE = f"""CASE violation_county
        WHEN 'K' THEN 33 WHEN 'BKLYN' THEN 4 ELSE {_BOROCODE}
    END"""

_YEARLY_COUNTS = ", ".join(
    f"count(*) FILTER (issue_year = {year}) AS count_{year}"
    for year in range(2015, 2020)
)


def _parse_house_number_sql(column: str) -> str:
    is_valid = f"regexp_full_match({column}, {_HOUSE_NUMBER_PATTERN})"
    return f"CASE WHEN {is_valid} THEN TRY_CAST(string_split({column}, '-') AS BIGINT[]) END"


def _tables(borocode_expr: str = _BOROCODE) -> str:
    return f"""
WITH tickets AS MATERIALIZED (
    SELECT
        row_number() OVER () AS ticket,
        summons_number,
        TRY_CAST(regexp_extract(issue_date, '^[^,/]*/[^,/]*/(201[5-9])([,/]|$)', 1) AS INTEGER)
            AS issue_year,
        {borocode_expr} AS borocode,
        nullif(upper({collapse_spaces_sql("street_name")}), '') AS street,
        house_number,
        {_parse_house_number_sql("house_number")} AS house_parts,
        house_parts[-1] % 2 = 1 AS is_odd
    FROM parking_tickets
), clean AS (
    SELECT * FROM tickets
    WHERE issue_year IS NOT NULL AND borocode IS NOT NULL
        AND street IS NOT NULL AND house_parts IS NOT NULL
), entries AS (
    SELECT *, upper({collapse_spaces_sql("name")}) AS street
    FROM (SELECT *, unnest([full_stree, st_label]) AS name FROM street_segments)
    WHERE physicalid IS NOT NULL AND street <> ''
), usable AS (
    SELECT physicalid, street, borocode,
        {_parse_house_number_sql("l_low_hn")} AS l_low, {_parse_house_number_sql("l_high_hn")} AS l_high,
        {_parse_house_number_sql("r_low_hn")} AS r_low, {_parse_house_number_sql("r_high_hn")} AS r_high
    FROM entries
    WHERE l_low IS NOT NULL AND l_high IS NOT NULL AND r_low IS NOT NULL AND r_high IS NOT NULL
), sides AS (
    SELECT physicalid, street, borocode, 'L' AS side, l_low AS low, l_high AS high FROM usable
    UNION ALL
    SELECT physicalid, street, borocode, 'R', r_low, r_high FROM usable
), matches AS (
    SELECT clean.*, physicalid, side
    FROM clean JOIN sides USING (street, borocode)
    WHERE is_odd = (side = 'L') AND low <= house_parts AND house_parts <= high
), placed AS (
    SELECT ticket, summons_number, issue_year, borocode, side, min(physicalid) AS physicalid
    FROM matches GROUP BY ALL
), named AS (
    SELECT DISTINCT physicalid FROM entries
), known AS (
    SELECT DISTINCT street, borocode FROM entries WHERE borocode IS NOT NULL
)"""


VIOLATION_TRENDS = f"""{_tables()}
SELECT physicalid, {_YEARLY_COUNTS}, {five_year_slope("count")} AS ols_coef
FROM named LEFT JOIN placed USING (physicalid)
GROUP BY physicalid
"""

VIOLATION_TRENDS_LEGACY = f"""{_tables(_LEGACY_BOROCODE)}, counted AS (
    SELECT * FROM matches
    WHERE ticket IN (
        SELECT min(ticket) FROM clean GROUP BY street, borocode, issue_year, house_number
    )
)
SELECT physicalid, {_YEARLY_COUNTS}, {five_year_slope("count")} AS ols_coef
FROM named LEFT JOIN counted USING (physicalid)
GROUP BY physicalid
"""

_YEARLY_COUNTS_ARRAY = "[count_2015, count_2016, count_2017, count_2018, count_2019]"

LEGACY_REPORT_CHANGES = f"""
SELECT
    physicalid,
    list_sum(a.counts)::BIGINT AS old_tickets,
    a.ols_coef AS old_ols_coef,
    list_sum(b.counts)::BIGINT AS new_tickets,
    b.ols_coef AS new_ols_coef
FROM (SELECT *, {_YEARLY_COUNTS_ARRAY} AS counts FROM ({VIOLATION_TRENDS_LEGACY})) a
JOIN (SELECT *, {_YEARLY_COUNTS_ARRAY} AS counts FROM ({VIOLATION_TRENDS})) b USING (physicalid)
WHERE a.counts <> b.counts
"""

REPORT_TOTAL = f"""{_tables()}
SELECT (SELECT count(*) FROM named) AS report_rows, (SELECT count(*) FROM placed) AS total
"""

TOP_RISING_SEGMENTS = f"""{_tables()}, slopes AS (
    SELECT borocode, physicalid, {_YEARLY_COUNTS}, {five_year_slope("count")} AS ols_coef
    FROM placed GROUP BY borocode, physicalid
)
SELECT
    borocode,
    (row_number() OVER (PARTITION BY borocode ORDER BY ols_coef DESC, physicalid))::INT AS place,
    physicalid,
    ols_coef
FROM slopes WHERE ols_coef > 0 QUALIFY place <= 10
"""

ADDRESS_RANGE_JOIN = f"""{_tables()}
SELECT summons_number, issue_year, physicalid, side FROM placed
"""

CLEAN_VIOLATIONS = f"""{_tables()}
SELECT * EXCLUDE (ticket) FROM clean
"""

DISTINCT_TICKET_ADDRESSES = f"""{_tables()}
SELECT DISTINCT street, borocode, issue_year, house_number FROM clean
"""

STREET_TICKET_COUNTS = f"""{_tables()}
SELECT street, borocode, count(ticket) AS tickets
FROM known LEFT JOIN clean USING (street, borocode)
GROUP BY ALL
"""

TICKET_MATCH_AUDIT = f"""{_tables()}
SELECT
    CASE
        WHEN tickets.issue_year IS NULL THEN 'bad_year'
        WHEN tickets.borocode IS NULL THEN 'bad_county'
        WHEN tickets.street IS NULL THEN 'no_street'
        WHEN tickets.house_parts IS NULL THEN 'bad_house'
        WHEN known.street IS NULL THEN 'unknown_street'
        WHEN placed.ticket IS NULL THEN 'no_range'
        ELSE 'matched'
    END AS outcome,
    count(*) AS tickets
FROM tickets
LEFT JOIN known ON known.street = tickets.street AND known.borocode = tickets.borocode
LEFT JOIN placed ON placed.ticket = tickets.ticket
GROUP BY ALL
"""

UNMATCHED_STREET_SUGGESTIONS = f"""{_tables()}, unknown AS (
    SELECT street, borocode, count(*) AS tickets
    FROM tickets ANTI JOIN known USING (street, borocode)
    WHERE street IS NOT NULL AND borocode IS NOT NULL
    GROUP BY ALL
), candidates AS MATERIALIZED (
    -- levenshtein counts bytes, and a code point has up to four.
    SELECT unknown.street, borocode, known.street AS name
    FROM unknown JOIN known USING (borocode)
    WHERE abs(length(unknown.street) - length(known.street)) <= 1
        AND levenshtein(unknown.street, known.street) <= 4
), one_typo AS (
    SELECT street, borocode, min(name) AS suggestion
    FROM (SELECT *, unnest(range(length(street) + 1)) AS kept FROM candidates)
    WHERE left(street, kept) = left(name, kept) AND (
        substr(street, kept + 2) IN (substr(name, kept + 1), substr(name, kept + 2))
        OR substr(street, kept + 1) = substr(name, kept + 2)
    )
    GROUP BY ALL
)
SELECT * FROM unknown LEFT JOIN one_typo USING (street, borocode)
"""

UNCOVERED_BLOCKS = f"""{_tables()}
SELECT
    street,
    borocode,
    if(is_odd, 'L', 'R') AS side,
    if(len(house_parts) > 1, house_parts[1], house_parts[1] // 100) AS block,
    count(DISTINCT house_number) AS addresses,
    count(*) AS tickets
FROM clean SEMI JOIN known USING (street, borocode) ANTI JOIN placed USING (ticket)
GROUP BY ALL
"""

REPEATED_SUMMONSES = """
SELECT summons_number, sum(n)::BIGINT AS copies, count(*) AS versions
FROM (
    SELECT summons_number, issue_date, violation_county, house_number, street_name, count(*) AS n
    FROM parking_tickets GROUP BY ALL
)
GROUP BY summons_number HAVING copies > 1
"""

COUNTY_CODE_LOOKUP = f"""
SELECT coalesce(violation_county, '') AS county, {_BOROCODE} AS borocode, count(*) AS tickets
FROM parking_tickets GROUP BY ALL
"""

CLASSIFY_NUMERIC = r"""
SELECT
    summons_number,
    house_number,
    coalesce(regexp_full_match(house_number, '\p{Nd}+'), false) AS is_number,
    if(is_number, 'Number', 'Not a number') AS verdict
FROM parking_tickets
"""

STREET_SEGMENT_INDEX = f"""{_tables()}
SELECT
    street,
    borocode,
    count(*)::INT AS segment_count,
    list(
        struct_pack(physicalid, l_low_hn, l_high_hn, r_low_hn, r_high_hn)
        ORDER BY physicalid, l_low_hn NULLS FIRST, l_high_hn NULLS FIRST,
            r_low_hn NULLS FIRST, r_high_hn NULLS FIRST
    ) AS segments
FROM (SELECT DISTINCT * EXCLUDE (name, full_stree, st_label) FROM entries)
WHERE borocode IS NOT NULL
GROUP BY street, borocode
"""

OVERLAPPING_SEGMENTS = f"""{_tables()}
SELECT DISTINCT a.physicalid AS physicalid_a, b.physicalid AS physicalid_b, side
FROM sides a JOIN sides b USING (street, borocode, side)
WHERE a.physicalid < b.physicalid AND greatest(a.low, b.low) <= least(a.high, b.high)
"""

STREET_SEGMENT_PAGES = f"""
SELECT street, borocode, page, segments[100 * page + 1 : 100 * page + 100] AS segments
FROM (SELECT *, unnest(range((segment_count + 99) // 100)) AS page FROM ({STREET_SEGMENT_INDEX}))
"""
