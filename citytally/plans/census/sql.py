"""DuckDB equivalents of the census queries that can be expressed in SQL."""

CENSUS_FEATURES = """
WITH labels AS (
    SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INT AS label_index
    FROM census_people WHERE category IS NOT NULL GROUP BY category
)
SELECT person_id, [age, education_num]::DOUBLE[] AS features, label_index, category AS decoded
FROM census_people JOIN labels USING (category)
WHERE age IS NOT NULL AND education_num IS NOT NULL
"""

CENSUS_COLUMN_PROFILE = r"""
WITH cells AS (
    SELECT column_name, nullif(cell, '') AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT 1 AS one) LEFT JOIN census_people ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        person_id, age, work_sector, education_num, hours_per_week, survey_weight, category
    ))
)
SELECT
    column_name,
    CASE
        WHEN count(cell) = 0 THEN 'text'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
        WHEN count(TRY_CAST(cell AS DOUBLE)) = count(cell) THEN 'fractional'
        ELSE 'text'
    END AS kind,
    count(cell) AS filled,
    if(kind = 'text', NULL, sum(TRY_CAST(cell AS DOUBLE))) AS total
FROM cells GROUP BY column_name
"""
