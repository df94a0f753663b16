-- Each till line against the best of all prices that cover its day.
SELECT s.company, store_no, terminal_no, transaction_no, line_no,
       price AS charged_price,
       unit_price AS list_price,
       CASE WHEN p.variant_code = '' THEN 'item' WHEN p.variant_code <> '' THEN 'variant' END
           AS price_level,
       (price - unit_price)::DECIMAL(28, 4) AS price_gap
FROM dated_till_lines s
LEFT JOIN price_intervals p
    ON p.company = s.company AND p.item_no = s.item_no AND p.variant_code IN ('', s.variant_code)
   AND day BETWEEN starts AND last_day
QUALIFY row_number() OVER (
    PARTITION BY s.company, store_no, terminal_no, transaction_no, line_no
    ORDER BY p.variant_code = '', priority DESC) = 1
