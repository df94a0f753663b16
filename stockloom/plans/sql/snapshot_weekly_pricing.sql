-- The control totals of the whole weekly price history.
SELECT price_date, company, count(*) AS row_count, count(variant_price) AS priced_rows,
       sum(item_price)::DECIMAL(28, 4) AS item_price_sum,
       sum(variant_price)::DECIMAL(28, 4) AS variant_price_sum
FROM weekly_item_pricing
GROUP BY ALL
