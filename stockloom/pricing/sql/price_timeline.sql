-- The winning price is looked up on every day on which it could change; changes bound the runs.
WITH turning_days AS (
    SELECT DISTINCT company, item_no, variant_code, unnest([starts, last_day + 1]) AS day
    FROM price_intervals
), winners AS (
    SELECT t.*, (
        SELECT arg_max(unit_price, priority)
        FROM price_intervals p
        WHERE p.company = t.company AND p.item_no = t.item_no AND p.variant_code = t.variant_code
          AND t.day BETWEEN starts AND last_day) AS unit_price
    FROM turning_days t
    WHERE year(day) < 20000
), changes AS (
    SELECT * FROM winners
    QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (
        PARTITION BY company, item_no, variant_code ORDER BY day)
)
SELECT company, item_no, variant_code, day AS valid_from,
       lead(day) OVER (PARTITION BY company, item_no, variant_code ORDER BY day) - 1 AS valid_to,
       unit_price
FROM changes
QUALIFY unit_price IS NOT NULL AND year(day) <= 9999
