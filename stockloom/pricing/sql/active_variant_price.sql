-- The newest undated public price of each variant code.
SELECT company, item_no, variant_code, unit_price, on_markdown
FROM public_prices
WHERE starting_date = '0001-01-01'
QUALIFY row_number() OVER (PARTITION BY company, item_no, variant_code ORDER BY priority DESC) = 1
