-- Usable public prices, with a far date for an open end and '' for the item level.
SELECT company, item_no, coalesce(variant_code, '') AS variant_code, unit_price, priority, starts,
       if(year(ends) >= 1900, ends, DATE '20000-01-01') AS last_day
FROM public_prices
WHERE item_no IS NOT NULL AND unit_price IS NOT NULL AND starts IS NOT NULL
