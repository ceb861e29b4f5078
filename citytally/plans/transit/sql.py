"""DuckDB SQL equivalents of the transit queries."""

_UPDATES_CTE = """
WITH updates AS (
    SELECT
        line_no,
        scraped_at,
        string_split(string_split(status_text, ' : ')[1], ',') AS names,
        string_split(status_text, ' : ')[2] AS status,
        contains(status_text, 'Delays') AS is_delayed
    FROM service_updates
), per_line AS (
    SELECT unnest(list_distinct(names)) AS line_name, status, scraped_at, line_no, is_delayed
    FROM updates WHERE status IS NOT NULL AND scraped_at IS NOT NULL
)"""

DELAYED_LINES = f"""{_UPDATES_CTE}
SELECT line_name, count(*) AS mentions, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM (SELECT unnest(names) AS line_name FROM updates WHERE is_delayed)
GROUP BY line_name
"""

EXPANDED_STATUS = f"""{_UPDATES_CTE}
SELECT line_no, place::INT AS place, line_name, status, line_name || ' : ' || status AS update_text
FROM (SELECT *, generate_subscripts(names, 1) AS place, unnest(names) AS line_name FROM updates)
WHERE status IS NOT NULL
"""

DELAY_EPISODES = f"""{_UPDATES_CTE}, numbered AS (
    SELECT *, count(*) FILTER (NOT is_delayed) OVER (
        PARTITION BY line_name ORDER BY scraped_at DESC, line_no DESC
    ) AS episode
    FROM per_line
)
SELECT
    line_name,
    first(line_no ORDER BY scraped_at, line_no) AS first_line_no,
    min(scraped_at) AS started_at,
    max(scraped_at) FILTER (NOT is_delayed) AS ended_at,
    count(*) FILTER (is_delayed) AS updates
FROM numbered GROUP BY line_name, episode HAVING bool_or(is_delayed)
"""

LINE_UPDATES = f"""{_UPDATES_CTE}
SELECT * FROM per_line
"""
