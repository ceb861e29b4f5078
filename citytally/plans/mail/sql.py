"""DuckDB SQL equivalents of the mail queries."""

from citytally.functions.sql import collapse_spaces_sql

_STAFF_CTE = f"""
WITH RECURSIVE listed AS (
    SELECT *, unnest(string_split(recipients, ';')) AS recipient FROM mail_headers
), parties AS (
    SELECT sender AS address, true AS is_sender FROM mail_headers
    UNION ALL
    SELECT recipient, false FROM listed
), directory AS MATERIALIZED (
    SELECT
        address,
        array_to_string([
            array_to_string([
                upper(word[1]) || lower(word[2:])
                FOR word IN string_split({collapse_spaces_sql("piece")}, ' ')
            ], ' ')
            FOR piece IN string_split(split_part(address, '@corp.example', 1), '.')
        ], ' ') AS display_name,
        count(*) FILTER (is_sender) AS sent,
        count(*) FILTER (NOT is_sender) AS received
    FROM parties WHERE ends_with(address, '@corp.example')
    GROUP BY address
), received AS (
    SELECT DISTINCT s.display_name AS a, r.display_name AS b, sent_at, line_no
    FROM listed JOIN directory s ON s.address = sender JOIN directory r ON r.address = recipient
    WHERE s.display_name <> r.display_name
), wrote AS MATERIALIZED (
    SELECT a, b, count(*) AS mails FROM received GROUP BY ALL
), mutual AS MATERIALIZED (
    SELECT a, b FROM wrote INTERSECT SELECT b, a FROM wrote
)"""

EMAIL_NAMES = f"""{_STAFF_CTE}
SELECT * FROM directory
"""

RECIPROCAL_PAIRS = f"""{_STAFF_CTE}
SELECT 'reciprocal' AS relation, a AS name_a, b AS name_b, a || ' : ' || b AS pair
FROM mutual WHERE a < b
"""

DIRECTED_PAIRS = f"""{_STAFF_CTE}
SELECT a AS sender_name, b AS recipient_name, mails FROM wrote ANTI JOIN mutual USING (a, b)
"""

SOCIAL_TRIANGLES = f"""{_STAFF_CTE}
SELECT x.a AS name_a, x.b AS name_b, y.b AS name_c
FROM mutual x JOIN mutual y ON y.a = x.b JOIN mutual z ON z.a = x.a AND z.b = y.b
WHERE x.a < x.b AND y.a < y.b
"""

MAIL_CIRCLES = f"""{_STAFF_CTE}, reaches(person, other) AS (
    SELECT a, a FROM mutual
    UNION
    SELECT b, other FROM reaches JOIN mutual ON a = person WHERE other < b
), circles AS (
    SELECT person, min(other) AS circle FROM reaches GROUP BY person
)
SELECT *, count(*) OVER (PARTITION BY circle) AS circle_size FROM circles
"""

MAIL_HOPS = f"""{_STAFF_CTE}, hub AS (
    SELECT a FROM mutual GROUP BY a ORDER BY count(*) DESC, a LIMIT 1
), reached(person, hops) USING KEY (person) AS (
    SELECT a, 0 FROM hub
    UNION ALL
    SELECT DISTINCT b, hops + 1 FROM reached JOIN mutual ON a = person
    WHERE b NOT IN (SELECT person FROM recurring.reached)
)
SELECT * FROM reached
"""

ELEMENT_COUNTS = """
SELECT
    line_no,
    len(string_split(recipients, ';'))::INT AS recipient_count,
    len(list_distinct(string_split(recipients, ';')))::INT AS distinct_recipients,
    length(sender)::INT AS sender_chars,
    len(list_distinct(regexp_extract_all(sender, '(?s).')))::INT AS distinct_sender_chars
FROM mail_headers
"""

MAIL_REPLY_TIMES = f"""{_STAFF_CTE}, replies AS (
    SELECT a, b, (epoch_us(sent_at) - epoch_us(lag(sent_at) OVER thread)) // 1000000 AS seconds
    FROM received WHERE sent_at IS NOT NULL
    WINDOW thread AS (PARTITION BY least(a, b), greatest(a, b) ORDER BY sent_at, line_no)
    QUALIFY lag(a) OVER thread = b
)
SELECT
    a AS person,
    count(*) AS replies,
    count(DISTINCT b) AS partners,
    avg(seconds) AS mean_wait_seconds,
    max(seconds) AS longest_wait_seconds
FROM replies GROUP BY a
"""
