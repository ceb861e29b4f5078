"""DuckDB SQL equivalents of the sales queries."""

from citytally.functions.sql import five_year_slope

_CLEAN_PURCHASES_CTE = r"""
WITH counted AS (
    SELECT
        line_no,
        customer_id,
        product_id,
        CASE WHEN regexp_full_match(sale_date, '\d{4}/\d\d/\d\d') AND sale_date >= '0001'
            THEN try_strptime(sale_date, '%Y/%m/%d')::DATE END AS sold_on,
        TRY_CAST(item_cost AS DECIMAL(18, 2)) AS cost
    FROM purchases
    WHERE customer_id IS NOT NULL AND product_id <> ''
        AND regexp_full_match(item_cost, '-?\d{1,16}(\.\d\d?)?')
)"""

_YEARLY_REVENUE = ", ".join(
    f"coalesce(sum(cost) FILTER (year(sold_on) = {year}), 0)::DECIMAL(28, 2) AS revenue_{year}"
    for year in range(2015, 2020)
)

SALES_SUMMARY = f"""{_CLEAN_PURCHASES_CTE}
SELECT
    product_id,
    count(DISTINCT customer_id) AS customer_count,
    sum(cost)::DECIMAL(28, 2) AS total_revenue
FROM counted GROUP BY product_id
"""

CUSTOMER_RUNS = f"""{_CLEAN_PURCHASES_CTE}, neighbours AS (
    SELECT *, lag(customer_id) OVER (PARTITION BY product_id ORDER BY line_no) AS before
    FROM counted
)
SELECT
    product_id,
    count(*) FILTER (before IS DISTINCT FROM customer_id) AS runs,
    count(DISTINCT customer_id) AS customer_count
FROM neighbours GROUP BY product_id
"""

PRODUCT_REVENUE_TRENDS = f"""{_CLEAN_PURCHASES_CTE}
SELECT product_id, {_YEARLY_REVENUE}, ({five_year_slope("revenue")})::DOUBLE AS slope
FROM counted WHERE year(sold_on) BETWEEN 2015 AND 2019
GROUP BY product_id
"""

TYPED_PURCHASES = f"""{_CLEAN_PURCHASES_CTE}
SELECT * FROM counted WHERE product_id <> 'N/A' AND sold_on IS NOT NULL
"""

SORTED_PURCHASES = """
SELECT
    line_no,
    customer_id,
    sale_date,
    row_number() OVER (ORDER BY customer_id NULLS LAST, sale_date NULLS LAST, line_no) AS place
FROM purchases
"""

FIRST_PURCHASES = """
SELECT * FROM purchases ORDER BY customer_id NULLS LAST, line_no LIMIT 10
"""

PRODUCT_PAIRS = """
WITH items AS (
    SELECT DISTINCT transaction_id, product_id FROM purchases
    WHERE transaction_id != '' AND product_id != ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own FROM items
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS baskets,
    a.own AS baskets_a,
    b.own AS baskets_b,
    count(*) * (SELECT count(DISTINCT transaction_id) FROM items) / (a.own * b.own) AS lift
FROM counted a JOIN counted b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.own, b.own
HAVING count(*) > 1
"""
