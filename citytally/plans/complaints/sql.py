"""DuckDB SQL equivalents of the complaint queries."""

_COMPLAINTS_CTE = r"""
WITH dated AS (
    SELECT product, company, year(TRY_CAST(date_received AS DATE))::INT AS received_year
    FROM complaints
    WHERE regexp_full_match(date_received, '\d{4}-\d\d?-\d\d?') AND received_year > 0
), per_company AS (
    SELECT lower(product) AS product, received_year, company, count(*) AS n
    FROM dated WHERE product <> '' AND company <> ''
    GROUP BY ALL
)"""

COMPLAINTS_REPORT = f"""{_COMPLAINTS_CTE}
SELECT
    product,
    received_year,
    sum(n)::BIGINT AS total_complaints,
    count(*) AS total_companies,
    round_even(100 * max(n) / sum(n), 0)::INT AS highest_percent
FROM per_company GROUP BY product, received_year
"""

COMPLAINTS_REPORT_POSITIONAL = f"""{_COMPLAINTS_CTE}, with_blanks AS (
    SELECT upper(coalesce(product, '')) AS product, received_year, coalesce(company, ''),
        count(*) AS n
    FROM dated GROUP BY ALL
)
SELECT
    product,
    received_year,
    sum(n)::BIGINT AS total_complaints,
    count(*) AS total_companies,
    ((200 * max(n) + sum(n)) // (2 * sum(n)))::INT AS highest_percent
FROM with_blanks GROUP BY product, received_year
"""

TOP_COMPANIES_PER_PRODUCT = f"""{_COMPLAINTS_CTE}
SELECT
    product,
    received_year,
    (row_number() OVER (PARTITION BY product, received_year ORDER BY n DESC, company))::INT
        AS place,
    company,
    n AS company_complaints,
    n / sum(n) OVER (PARTITION BY product, received_year) AS share
FROM per_company QUALIFY place <= 3
"""

COMPANY_COMPLAINT_TRENDS = f"""{_COMPLAINTS_CTE}, points AS (
    SELECT company, received_year AS x, sum(n) AS y FROM per_company GROUP BY ALL
), sums AS (
    SELECT
        company,
        count(*)::INT AS years_seen,
        sum(y)::BIGINT AS total_complaints,
        count(*) * sum(x * y) - sum(x) * sum(y) AS covariance,
        nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0) AS variance
    FROM points GROUP BY company
)
SELECT
    company,
    years_seen,
    total_complaints,
    round_even(100 * covariance / variance, 0)::BIGINT / 100 AS slope
FROM sums
"""

LATEST_COMPLAINTS = """
SELECT complaint_id, line_no, date_received, product, company, public_response
FROM complaints WHERE complaint_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY complaint_id)
"""

COMPLAINTS_FROM_CSV = """
SELECT
    line_no,
    nullif(date_received, '') AS date_received,
    nullif(product, '') AS product,
    nullif(sub_product, '') AS sub_product,
    nullif(issue, '') AS issue,
    nullif(sub_issue, '') AS sub_issue,
    nullif(narrative, '') AS narrative,
    nullif(public_response, '') AS public_response,
    nullif(company, '') AS company,
    complaint_id
FROM complaints
"""
