-- The latest-starting item-level price in force on the reporting date.
SELECT company, item_no, starting_date, ending_date, unit_price, on_markdown
FROM public_prices
WHERE variant_code IS NULL
  AND starts <= DATE '2024-06-12'
  AND (ends > DATE '2024-06-12' OR ending_date = '0001-01-01')
QUALIFY row_number() OVER (PARTITION BY company, item_no ORDER BY priority DESC) = 1
