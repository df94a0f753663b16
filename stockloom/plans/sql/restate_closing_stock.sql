-- The whole weekly history built afresh after each batch, and compared with the one before.
WITH batches AS (
    SELECT upto, lag(upto) OVER (ORDER BY upto) AS earlier
    FROM (SELECT batch_no AS upto FROM item_ledger UNION SELECT batch_no FROM value_entry)
), entries AS (
    SELECT * FROM item_ledger JOIN batches ON batch_no <= upto
    QUALIFY row_number() OVER (
        PARTITION BY upto, company, entry_no ORDER BY batch_no DESC, row_version DESC) = 1
), valued AS (
    SELECT * FROM value_entry JOIN batches ON batch_no <= upto
    QUALIFY row_number() OVER (
        PARTITION BY upto, company, entry_no ORDER BY batch_no DESC, row_version DESC) = 1
), costs AS (
    SELECT upto, company, ledger_entry_no AS entry_no, sum(cost_actual) AS actual,
           sum(coalesce(cost_actual, 0) + coalesce(cost_expected, 0)) AS whole
    FROM valued
    GROUP BY ALL
), mondays AS (
    SELECT unnest(generate_series(DATE '2023-05-29', DATE '2024-06-10', INTERVAL 7 DAY))::DATE
        AS monday
), weeks AS (
    SELECT upto, company, location_code, item_no, variant_code, monday, {
        moved: coalesce(sum(quantity) FILTER (day >= monday), 0)::DECIMAL(28, 4),
        whole: coalesce(sum(whole) FILTER (day >= monday), 0)::DECIMAL(28, 4),
        actual: coalesce(sum(actual) FILTER (day >= monday), 0)::DECIMAL(28, 4),
        closing: coalesce(sum(quantity), 0)::DECIMAL(28, 4)
    } AS figures
    FROM entries
    JOIN valid_dates ON date_text = posting_date
    LEFT JOIN costs USING (upto, company, entry_no)
    JOIN mondays ON day <= monday + 6
    WHERE location_code || item_no || variant_code IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT b.upto AS batch_no, company, location_code, item_no, variant_code, monday,
           max(figures) FILTER (w.upto = b.earlier) AS was,
           max(figures) FILTER (w.upto = b.upto) AS became
    FROM weeks w JOIN batches b ON w.upto IN (b.earlier, b.upto) AND b.earlier IS NOT NULL
    GROUP BY ALL
), prices AS (
    SELECT company, item_no, variant_code, price_date - 5 AS monday,
           min(variant_price) AS variant_price, min(item_price) AS item_price
    FROM weekly_item_pricing
    GROUP BY ALL
)
SELECT batch_no, company, location_code, item_no, variant_code,
       strftime(monday, '%Y%m%d')::BIGINT AS date_id,
       CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       was.closing AS closing_before, became.moved AS quantity, became.whole AS cost_total,
       became.actual AS cost_actual, became.closing AS closing_stock,
       if(became IS NULL, NULL, variant_price) AS variant_price,
       if(became IS NULL, NULL, item_price) AS item_price
FROM compared LEFT JOIN prices USING (company, item_no, variant_code, monday)
WHERE was IS DISTINCT FROM became
